"""Document fingerprinting and similarity clustering with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A *spot* is a stop word, its *anchor*, plus a chain of the content words that follow it. Stop words are frequent in
prose and rare in menus and tables, so a text's set of spots captures its prose and ignores boilerplate.

Sets are compared by Jaccard similarity, after pruning the candidate pairs:

- Length filter: similar sets have similar sizes, so sets are partitioned by size and compared only within the same
  or an adjacent partition.
- Prefix and positional filters: with signatures ordered rarest first, similar sets share one in their prefixes (Xiao et
  al., 2008). Only prefixes are indexed, in a *bucket* per partition and signature, and positions bound the overlap.
- Identical sets are deduplicated first. A bucket's sets are then compared with its representative, and after that only
  with sets in other groups. A large cluster of near-duplicates thus costs one comparison per set, not one per pair.

Only Spark SQL functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from emberfit.llm import corpus
from emberfit.llm.components import connected_components
from emberfit.operators.joins import join_lookup, join_salted
from emberfit.settings import require_positive

# Articles, conjunctions, prepositions and auxiliary verbs of English, German, French and Spanish, one line each.
COMMON_WORDS = tuple("""
    a an and are as at be by can do for from has have in is it of on or that the this to was were will with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Words are defined by their delimiters, so letters that are newer than the JVM's Unicode tables also match.
_WORD = r"[^\p{Z}\p{P}\p{S}\p{Cc}]++"

# Broadcast the counts of signatures with more than 1/N of the shared postings. Fewer than N signatures can qualify.
_FREQUENT_SIGNATURES = 1 << 17

# Relax bounds by this factor so that rounding errors cannot prune a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9

_BUCKET_KEY = ["partition", "signature"]
_PAIR_SIDE_COLUMNS = ["set_id", "size", "rest"]


@dataclass(frozen=True)
class SpotConfig:
    """Defines a signature: one of the lowercase ``anchors``, plus a ``chain`` of every ``distance``-th content word.

    If a text has fewer than ``fewest`` anchors, or fewer than one per ``scarcest`` words, every word is used as an
    anchor. This way very short texts, tables and other languages are fingerprinted on all their words.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    fewest: int = 8
    scarcest: int = 32

    def __post_init__(self):
        require_positive(
            chain=self.chain,
            distance=self.distance,
            fewest=self.fewest,
            scarcest=self.scarcest,
        )


def _array_indices(values: Column) -> Column:
    return transform(values, lambda _, index: index)


def signatures(text: Column, config: SpotConfig = SpotConfig()) -> Column:
    """Return a text's sorted, distinct signatures as 64-bit hashes, ignoring case, punctuation and whitespace.

    A chain truncated by the end of the text is kept if it has at least one word. A text with no chains, such as a null
    or empty one, uses the hash of the full text as its only signature, so the set is never empty.
    """
    text = coalesce(text, lit(""))

    def is_anchor(word: Column) -> Column:
        return word.isin(*config.anchors)

    def classify_words(words: Column) -> Column:
        return struct(
            words.alias("words"),
            F.filter(words, lambda word: ~is_anchor(word)).alias("content"),
            F.filter(_array_indices(words), lambda pos: is_anchor(words[pos])).alias(
                "anchors"
            ),
        )

    def hash_spots(parts: Column) -> Column:
        words = parts["words"]
        content = parts["content"]
        anchors = parts["anchors"]

        def hash_chain(anchor: Column, offset: Column) -> Column:
            chain_words = [
                get(content, offset + (config.distance * (n + 1) - 1))
                for n in range(config.chain)
            ]
            return xxhash64(anchor, *chain_words)

        # Anchor n is preceded by n anchors, and therefore by ``pos - n`` content words.
        valid_anchors = F.filter(
            anchors, lambda pos, n: pos - n + config.distance <= F.size(content)
        )
        anchor_hashes = transform(
            valid_anchors, lambda pos, n: hash_chain(words[pos], pos - n)
        )
        has_few_anchors = (F.size(anchors) < config.fewest) | (
            F.size(anchors) < F.size(words) / config.scarcest
        )
        fallback_anchors = F.slice(
            content, 1, greatest(F.size(content) - config.distance, lit(0))
        )
        all_hashes = concat(
            anchor_hashes,
            transform(fallback_anchors, lambda word, pos: hash_chain(word, pos + 1)),
        )
        return when(has_few_anchors, all_hashes).otherwise(anchor_hashes)

    def to_signature_set(hashes: Column) -> Column:
        return when(F.size(hashes) > 0, sort_array(array_distinct(hashes))).otherwise(
            array(xxhash64(text))
        )

    words = regexp_extract_all(lower(text), lit(_WORD), 0)
    return corpus.let(
        corpus.let(corpus.let(words, classify_words), hash_spots), to_signature_set
    )


def fingerprint(signature_set: Column) -> Column:
    """Encode a signature set as a string, with 16 hexadecimal digits per signature."""
    return lower(
        array_join(
            transform(signature_set, lambda signature: lpad(F.hex(signature), 16, "0")),
            "",
        )
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, short-circuiting to 0 if their size ratio is below ``threshold``."""
    sizes = F.size(left), F.size(right)
    jaccard = corpus.let(
        F.size(array_intersect(left, right)),
        lambda shared: shared / (sizes[0] + sizes[1] - shared),
    )
    return when(least(*sizes) / greatest(*sizes) < threshold, 0.0).otherwise(jaccard)


def compute_signatures(docs: DataFrame, config: SpotConfig = SpotConfig()) -> DataFrame:
    """Return ``doc_id`` and ``signatures`` for each row, computed from its full text."""
    return corpus.texts(docs).select(
        "doc_id", signatures(col("text"), config).alias("signatures")
    )


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return ``set_id``, ``size``, ``signature`` and its ``count`` for signatures that occur in more than one set."""
    postings = sets.select(
        "set_id",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    counts = corpus.settle(postings.groupBy("signature").count().filter("count > 1"))
    n_shared = counts.agg(zeroifnull(F.sum("count"))).first()[0]
    frequent = broadcast(counts.filter(col("count") > n_shared // _FREQUENT_SIGNATURES))
    rare = postings.join(frequent, "signature", "left_anti").join(
        counts.hint("merge"), "signature"
    )
    return postings.join(frequent, "signature").unionByName(rare)


def _bucket_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to the buckets where it may have a match, as the shorter or the longer side of the pair.

    ``rest`` counts the set's signatures from the bucket's signature onward. It is an upper bound on the overlap with
    any set whose first shared signature is the bucket's.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("signature")
    )
    size_partition = floor(log("size") / math.log(1.001 / threshold))
    ratio = col("rest") / col("size") / _TOLERANCE_FACTOR

    def make_entry(partition: Column, is_shorter: bool, min_ratio: float) -> Column:
        return when(
            ratio >= min_ratio,
            struct(partition.alias("partition"), lit(is_shorter).alias("is_shorter")),
        )

    as_longer = [
        make_entry(size_partition - offset, False, threshold) for offset in (0, 1)
    ]
    entries = array_compact(
        array(
            make_entry(size_partition, True, 2 * threshold / (1 + threshold)),
            *as_longer,
        )
    )
    ranked = _shared_postings(sets).withColumn(
        "rest", row_number().over(frequency_window)
    )
    return ranked.filter(ratio >= threshold).select(
        *_PAIR_SIDE_COLUMNS, "signature", inline(entries)
    )


def _may_overlap(
    max_overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    return max_overlap >= (size + other_size) * (
        _TOLERANCE_FACTOR * threshold / (1 + threshold)
    )


def _candidate_pairs(
    entries: DataFrame, other_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct shorter/longer set pairs that share a bucket, differ in group and pass the overlap bound."""
    renamed = [
        col(name).alias(f"other_{name}") for name in (*_PAIR_SIDE_COLUMNS, "group")
    ]
    right = other_entries.select(
        *_BUCKET_KEY, (~col("is_shorter")).alias("is_shorter"), *renamed
    )
    may_match = _may_overlap(
        least("rest", "other_rest"), col("size"), col("other_size"), threshold
    )
    pairs = join_salted(entries, right, [*_BUCKET_KEY, "is_shorter"]).filter(
        may_match & expr("group != other_group")
    )
    return corpus.settle(pairs.select("set_id", "other_set_id").distinct())


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return similar pairs as edges from ``node`` to a smaller ``root``. Salting spreads hot sets across tasks."""
    joined = join_salted(
        pairs, sets.toDF("other_set_id", "other_signatures"), ["other_set_id"]
    ).join(sets, "set_id")
    matches = joined.filter(
        jaccard_similarity(col("signatures"), col("other_signatures"), threshold)
        >= threshold
    )
    id_cols = "set_id", "other_set_id"
    return corpus.settle(
        matches.select(greatest(*id_cols).alias("node"), least(*id_cols).alias("root"))
    )


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("group", coalesce("root", "set_id")).drop("root")


def _pairs_with_representative(entries: DataFrame, threshold: float) -> DataFrame:
    """Pair each set with its bucket's representative, the set with the smallest fraction of rarer signatures."""
    singletons = entries.withColumn("group", col("set_id"))
    rank_key = struct(
        (col("rest") / col("size")).alias("share"),
        *_PAIR_SIDE_COLUMNS,
        "group",
        "is_shorter",
    )
    top_entries = (
        singletons.filter("is_shorter")
        .groupBy(*_BUCKET_KEY)
        .agg(F.max(rank_key).alias("best"))
    )
    return _candidate_pairs(
        singletons.filter("NOT is_shorter"),
        top_entries.select(*_BUCKET_KEY, "best.*"),
        threshold,
    )


def _remaining_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs that could merge two groups. Pairs within a bucket's largest group are never generated."""
    groups = entries.filter("is_shorter").groupBy(*_BUCKET_KEY, "group")
    group_stats = groups.agg(count("*").alias("n"), F.min("size").alias("shortest"))
    bucket_stats = group_stats.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("n", "group"))["group"].alias("largest"),
        F.min("shortest").alias("shortest"),
    )
    may_match = _may_overlap(col("rest"), col("size"), col("shortest"), threshold)
    members = corpus.settle(
        join_salted(entries, bucket_stats, _BUCKET_KEY).filter(may_match)
    )
    return _candidate_pairs(
        members.filter("is_shorter OR group = largest"),
        members.filter("group != largest"),
        threshold,
    )


def _cluster_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Cluster distinct sets, mapping each non-root ``node`` to ``root``, the smallest ``set_id`` in its component."""
    entries = corpus.settle(_bucket_entries(sets, threshold))
    indexed_sets = corpus.settle(
        join_lookup(sets, entries.select("set_id").distinct(), ["set_id"])
    )
    roots = connected_components(
        _links(_pairs_with_representative(entries, threshold), indexed_sets, threshold)
    )
    new_edges = _links(
        _remaining_pairs(corpus.settle(_with_group(entries, roots)), threshold),
        indexed_sets,
        threshold,
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.unionByName(new_edges))
    )


def _distinct_sets_and_docs(
    docs: DataFrame, config: SpotConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets (with a ``set_id``) and the documents, keyed by ``set_key``. The texts are read once."""
    key_parts = [
        lpad(F.hex(xxhash64(lit(seed), "signatures")), 16, "0") for seed in range(2)
    ]
    keyed = compute_signatures(docs, config).withColumn(
        "set_key", unhex(concat(*key_parts))
    )
    stacked = keyed.selectExpr(
        "set_key",
        "bigint(size(signatures)) AS n_signatures",
        "stack(2, true, signatures, NULL, false, NULL, doc_id) AS (is_set, signatures, doc_id)",
    )
    deduped = stacked.groupBy(*stacked.columns).agg(count("*").alias("copies"))
    materialized = corpus.settle(
        deduped.withColumn("set_id", monotonically_increasing_id())
    )
    return materialized.filter("is_set"), materialized.filter("NOT is_set").drop(
        "set_id", "signatures"
    )


def similar_groups(
    docs: DataFrame, threshold: float = 0.8, config: SpotConfig = SpotConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_signatures`` and ``component_id``, the smallest id in its connected component.

    Documents are connected, directly or transitively, if their signatures have a Jaccard similarity of at least
    ``threshold``. No matches are missed. Null text is treated as empty, and texts with no chains match only their exact
    duplicates. Duplicate rows each get the same result. Rows with a null id still connect others, but ``component_id``
    is null only if all ids in the component are. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    sets, doc_keys = _distinct_sets_and_docs(docs, config)
    roots = _cluster_sets(sets.select("set_id", "signatures"), threshold)
    min_doc_ids = doc_keys.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    grouped = corpus.settle(
        _with_group(
            sets.select("set_key", "set_id").join(min_doc_ids, "set_key"), roots
        )
    )
    component_ids = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    components = join_salted(grouped, component_ids, ["group"]).select(
        "set_key", "component_id"
    )
    exploded = join_salted(doc_keys, components, ["set_key"]).withColumn(
        "copy", expr("explode(sequence(1, copies))")
    )
    return exploded.select("doc_id", "n_signatures", "component_id")
