"""Detect benchmark contamination in documents, even when an item's numbers, names or units were changed.

Documents and items are normalised to *templates*: lower-cased words without punctuation, with typed placeholders for
numbers, names and units. Token windows (n-grams) are joined by hash, by template and also by literal text, so case
changes cannot hide a match. Windows that place an item at the same offset in a document form an *alignment*, which
binds each item value to the document value in the same slot. An alignment counts only if its bindings are consistent:
each value has a single replacement, and distinct names stay distinct. If an inconsistent alignment contains a long
verbatim passage of the item, its literal windows still count. An alignment with no content word, such as a list of
numbers or a question asking for a name, would match many texts, so only its literal windows count.

Boilerplate shared by many documents and many items does not cause a many-to-many join explosion. The windows that a
document shares with the benchmark form its *quotation*, and each distinct quotation is aligned once. It is compared
with an individual item only if they share a rare window. All other items are aligned in *equivalence classes* of items
with the same common windows.

Only Spark SQL functions are used, and no text is shuffled as long as the benchmark's windows can be broadcast.

Null and empty texts match nothing, and long texts are not truncated. Duplicate rows in either table count once.
Null ids are treated as ordinary ids. An empty benchmark leaves every document clean; an empty corpus returns no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from emberfit.llm import corpus
from emberfit.operators.joins import join_lookup

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Scripts written without spaces between words, plus the kana length and voicing marks. Each letter is a token.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar New_Tai_Lue Tai_Tham Javanese Balinese"
_UNSPACED = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS.split()) + r"ーｰﾞﾟ"
)

# Listing a-z first avoids the Unicode script lookup for most letters.
_WORD = rf"[a-zA-Z[\p{{L}}&&[^{_UNSPACED}]]][a-zA-Z\p{{M}}[\p{{L}}&&[^{_UNSPACED}]]]*+"
_TOKEN = _WORD + r"|\p{L}\p{M}*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥]"

# Minimum non-placeholder words, at least one a content word, for an alignment to match with substituted values.
_MIN_CONTENT_WORDS = 2

# A window is common if it occurs in more than this many items. This affects the execution plan, not what is detected.
_FEW_ITEMS = 8

_ITEM_COLUMNS = ["item", "item_id", "item_tokens"]

# English number words, which map to the same placeholder as digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion: first those with a regular -s plural, then the rest.
_COUNTABLE_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
_OTHER_UNITS = """
    mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min h hr mph $ € £ ¥ yen % percent
""".split()
UNITS = [*_COUNTABLE_UNITS, *[f"{unit}s" for unit in _COUNTABLE_UNITS], *_OTHER_UNITS]

# Words that often start an English sentence, so capitalisation does not mark them as names.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how if in is it its let my no of on or our she since so solve suppose that the their then there these they
    this to was we were what when where which while who why will with you
""".split()

# English stop words, which carry no information about a question's topic.
FUNCTION_WORDS = """
    a about after all an and are as at be been before but by can did do does each every for from had has have he her his
    how i if in into is it its many much my no not of on or our she since so than that the their then there these they
    this to was we were what when where which while who whom whose why will with you your
""".split()


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Windows are ``window`` tokens long; a shorter item is a single window. Items under ``shortest_template`` tokens
    match only literally, and those under ``shortest_phrase`` only as a document's entire text. Alignments with at most
    ``max_conflicts`` inconsistent bindings must cover ``enough_tokens`` of the item's tokens, or the fraction
    ``enough_share`` of them. A verbatim run of ``enough_tokens`` tokens matches regardless of the surrounding text.
    """

    window: int = 8
    shortest_template: int = 5
    shortest_phrase: int = 3
    enough_tokens: int = 13
    enough_share: float = 0.9
    max_conflicts: int = 0

    def __post_init__(self):
        if not 0 < self.shortest_phrase <= self.shortest_template <= self.window:
            raise ValueError(
                "shortest_phrase, shortest_template and window must be positive and in rising order"
            )


def _placeholder(token: Column, value: Column) -> Column:
    return (
        when(((token < ":") & (token >= "0")) | value.isin(NUMBER_WORDS), NUMBER)
        .when(value.isin(UNITS), UNIT)
        .when(
            (token != value)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~value.isin(SENTENCE_OPENERS),
            NAME,
        )
        .otherwise(value)
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def build_template(text: Column) -> Column:
    """Return a struct of parallel arrays: ``values`` (lower-cased tokens) and ``shape`` (with placeholders)."""

    def build_from_tokens(tokens: Column) -> Column:
        return corpus.let(
            transform(tokens, lambda token: lower(token)),
            lambda values: struct(
                values.alias("values"),
                zip_with(tokens, values, _placeholder).alias("shape"),
            ),
        )

    return corpus.let(regexp_extract_all(text, lit(_TOKEN), 0), build_from_tokens)


def _prefix_hash(tokens_col: str, start: Column, width: int) -> Column:
    """Hash a window's leading tokens, to filter out nearly all windows before they are built."""
    return xxhash64(*[get(tokens_col, start + k) for k in range(width)])


def _explode_token_positions(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its template and explode to one row per token position (``place``)."""
    other_cols = [column for column in texts.columns if column != "text"]
    templates = texts.select(
        *other_cols, inline(array(build_template(col("text"))))
    ).withColumn("n_tokens", size("shape"))
    return templates.withColumn(
        "place", expr("explode(if(n_tokens > 0, sequence(0, n_tokens - 1), NULL))")
    )


def _keyed_windows(positions: DataFrame, config: MatchConfig) -> DataFrame:
    """Slice the template to ``width`` tokens starting at ``place``, and emit one row per join ``key``.

    Windows that are very short or contain only placeholders get just the literal key.
    """
    slices = {
        name: F.slice(name, col("place") + 1, col("width"))
        for name in ("shape", "values")
    }
    has_template = (col("width") >= config.shortest_template) & exists(
        "shape", lambda token: ~_is_placeholder(token)
    )
    keys = array(concat_ws(" ", "values"), when(has_template, concat_ws(" ", "shape")))
    full_windows = positions.filter("place + width <= n_tokens").withColumns(slices)
    return full_windows.withColumn("key", explode(array_distinct(array_compact(keys))))


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the benchmark's windows. Items are also indexed in lower case, to match copies with uncapitalised names."""
    item_id = col("item_id").cast("bigint")
    text = corpus.text_column()
    case_variants = explode(array(text, lower(text)))
    items = benchmark.select(
        xxhash64(item_id, text).alias("item"),
        item_id.alias("item_id"),
        case_variants.alias("text"),
    )
    positions = _explode_token_positions(items).withColumn(
        "width", least("n_tokens", lit(config.window))
    )
    windows = _keyed_windows(positions, config).withColumn(
        "key_tokens", split("key", " ")
    )
    return windows.select(
        _prefix_hash("key_tokens", lit(0), config.shortest_template).alias("lead"),
        "width",
        "key",
        "item",
        "item_id",
        col("n_tokens").alias("item_tokens"),
        col("place").alias("item_place"),
        *[concat_ws(" ", name).alias(f"item_{name}") for name in ("shape", "values")],
    ).distinct()


def _count_conflicts(bindings: Column) -> Column:
    """Count conflicts among distinct bindings: extra replacements for one value, plus names sharing a replacement."""

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    originals = transform(
        bindings, lambda binding: concat(binding["kind"], binding["original"])
    )
    return count_duplicates(originals) + count_duplicates(
        F.filter(bindings, lambda binding: binding["kind"] == NAME)["replacement"]
    )


def _slot_bindings() -> Column:
    """Return the kind, item value and replacement in ``values`` for each slot of a window. Units drop a plural -s."""

    def build_binding(slot: Column) -> Column:
        def normalise(side: str) -> Column:
            return when(
                slot["shape"] == UNIT, regexp_replace(slot[side], "s$", "")
            ).otherwise(slot[side])

        original = normalise("item").alias("original")
        replacement = normalise("values").alias("replacement")
        return struct(slot["shape"].alias("kind"), original, replacement)

    shape = split("item_shape", " ")
    originals = split("item_values", " ")
    aligned = arrays_zip(shape.alias("shape"), originals.alias("item"), "values")
    return transform(
        F.filter(aligned, lambda slot: _is_placeholder(slot["shape"])), build_binding
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. Each group is bounded by one quotation and one item."""
    return array_distinct(flatten(collect_set(arrays)))


def _has_consecutive_run(positions: Column, length: int) -> Column:
    """Check whether an array of distinct positions contains ``length`` consecutive values."""

    def has_run(ordered: Column) -> Column:
        return (
            size(
                F.filter(
                    ordered,
                    lambda pos, k: get(ordered, k + length - 1) == pos + length - 1,
                )
            )
            > 0
        )

    return corpus.let(sort_array(positions), has_run)


def _shared_windows(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return document windows that also occur in an item. ``quotation`` is a 128-bit hash of them per document."""
    pos = col("place")
    prefix_width = config.shortest_template
    short_widths = (
        items.filter(col("width") < prefix_width).agg(collect_set("width")).first()[0]
    )
    prefix_hashes = array(
        _prefix_hash("shape", pos, prefix_width),
        *[
            _prefix_hash("values", pos, width)
            for width in (prefix_width, *short_widths)
        ],
    )
    positions = _explode_token_positions(corpus.select_keyed_texts(docs)).withColumn(
        "lead", explode(prefix_hashes)
    )
    # Prefix hashes and keys are deduplicated, so these joins filter the windows without fanning out per item.
    candidates = join_lookup(
        positions, items.select("lead", "width").distinct(), ["lead"]
    )
    keyed = _keyed_windows(
        candidates.filter(f"width >= {config.shortest_phrase} OR width = n_tokens"),
        config,
    )
    windows = keyed.select(*corpus.ROW_KEY, "place", "values", "key")
    shared = join_lookup(windows, items.select("key").distinct(), ["key"]).distinct()

    by_doc = Window.partitionBy(*corpus.ROW_KEY)
    rebased = shared.withColumn("place", pos - F.min("place").over(by_doc))
    hash_halves = [
        bit_xor(xxhash64(lit(salt), "place", "key", "values")).over(by_doc)
        for salt in range(2)
    ]
    return rebased.withColumn("quotation", concat_ws("-", *map(F.hex, hash_halves)))


def _match_items_by_coverage(joined: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate the windows shared by each ``quotation`` and item, and keep pairs that meet the coverage threshold."""
    pair_cols = ["quotation", *_ITEM_COLUMNS]
    shape = split("item_shape", " ")
    positions = sequence("item_place", col("item_place") + size("values") - 1)
    literal_positions = when(col("key") == col("item_values"), positions)
    fixed_positions = array_compact(
        zip_with(
            positions, shape, lambda pos, token: when(~_is_placeholder(token), pos)
        )
    )
    has_content = exists(
        shape, lambda token: ~token.isin(NUMBER, NAME, UNIT, *FUNCTION_WORDS)
    )
    alignments = joined.groupBy(*pair_cols, col("place") - col("item_place")).agg(
        _array_union_agg(positions).alias("covered"),
        _array_union_agg(literal_positions).alias("literal"),
        _array_union_agg(_slot_bindings()).alias("bindings"),
        (
            (size(_array_union_agg(fixed_positions)) >= _MIN_CONTENT_WORDS)
            & bool_or(has_content)
        ).alias("telling"),
    )
    is_consistent = col("consistent")
    is_template_match = is_consistent & col("telling")
    covered = when(is_template_match, col("covered")).otherwise(col("literal"))
    is_reparameterised = is_template_match & (size("covered") > size("literal"))
    matches = (
        alignments.withColumn(
            "consistent", _count_conflicts(col("bindings")) <= config.max_conflicts
        )
        .filter(
            is_consistent | _has_consecutive_run(col("literal"), config.enough_tokens)
        )
        .groupBy(*pair_cols)
        .agg(
            size(_array_union_agg(covered)).alias("n_covered"),
            bool_or(is_reparameterised).alias("reparameterised"),
        )
    )
    coverage = expr("n_covered / item_tokens AS coverage")
    return matches.filter(col("n_covered") >= _min_covered_tokens(config)).select(
        *pair_cols, coverage, "reparameterised"
    )


def _min_covered_tokens(config: MatchConfig) -> Column:
    """Return the minimum number of an item's tokens that a match must cover."""
    return least(
        ceil(F.round(col("item_tokens") * config.enough_share, 6)),
        lit(config.enough_tokens),
    )


def _item_equivalence_classes(
    common_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Assign each item a ``class``. Members have the same common windows and pattern of repeated slot values."""
    with_slots = common_windows.withColumn(
        "values", split("item_values", " ")
    ).withColumn("slots", _slot_bindings())
    sorted_windows = sort_array(
        collect_list(struct("item_place", "key", "item_shape", "slots"))
    ).alias("windows")
    start = col("windows")[0]["item_place"]
    layout = transform(
        "windows",
        lambda w: xxhash64(w["item_place"] - start, w["key"], w["item_shape"]),
    )
    pattern = transform("slots", lambda slot: array_position("slots", slot))
    classes = (
        with_slots.groupBy(*_ITEM_COLUMNS)
        .agg(sorted_windows)
        .withColumn("slots", flatten("windows.slots"))
    )
    return classes.select(
        *_ITEM_COLUMNS,
        xxhash64(layout, pattern, _min_covered_tokens(config)).alias("class"),
    )


def _find_quoted_items(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Match each ``quotation`` to individual items, and to class representatives that count as ``n_items`` items."""
    items = items.drop("lead", "width")
    output_cols = ["quotation", "item_id", "coverage", "reparameterised", "n_items"]
    items_per_key = items.groupBy("key").agg(count_distinct("item").alias("n"))
    common_keys = corpus.settle(items_per_key.filter(col("n") > _FEW_ITEMS).drop("n"))
    one = lit(1).cast("bigint")
    if common_keys.isEmpty():
        return (
            _match_items_by_coverage(join_lookup(windows, items, ["key"]), config)
            .withColumn("n_items", one)
            .select(*output_cols)
        )

    common_windows = corpus.settle(join_lookup(items, common_keys, ["key"]))
    rare_hits = corpus.settle(
        join_lookup(windows, items.join(common_keys, "key", "left_anti"), ["key"])
    )
    candidate_pairs = rare_hits.select("quotation", "item").distinct()
    common_hits = join_lookup(candidate_pairs, common_windows, ["item"]).join(
        windows, ["quotation", "key"]
    )
    item_matches = _match_items_by_coverage(
        rare_hits.unionByName(common_hits), config
    ).withColumn("n_items", one)

    members = corpus.settle(_item_equivalence_classes(common_windows, config))
    shortest_item = F.min(struct("item_tokens", "item_id", "item"))["item"].alias(
        "item"
    )
    classes = members.groupBy("class").agg(shortest_item, count("*").alias("n_members"))
    representative_matches = _match_items_by_coverage(
        join_lookup(
            windows, common_windows.join(classes, "item", "left_semi"), ["key"]
        ),
        config,
    )
    candidate_counts = (
        join_lookup(candidate_pairs, members.select("item", "class"), ["item"])
        .groupBy("quotation", "class")
        .count()
    )
    class_matches = join_lookup(representative_matches, classes, ["item"]).join(
        candidate_counts, ["quotation", "class"], "left"
    )
    remaining_matches = class_matches.withColumn(
        "n_items", expr("n_members - zeroifnull(count)")
    ).filter("n_items > 0")
    return item_matches.select(*output_cols).union(
        remaining_matches.select(*output_cols)
    )


def _find_quotations(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``quotation`` of each document that has one, and the items matched by each distinct quotation."""
    items = corpus.settle(_item_windows(benchmark, config))
    windows = corpus.settle(_shared_windows(docs, items, config))
    doc_quotations = (
        windows.filter("place = 0").select(*corpus.ROW_KEY, "quotation").distinct()
    )
    return doc_quotations, _find_quoted_items(
        windows.drop(*corpus.ROW_KEY).distinct(), items, config
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``digest``) and matched ``item_id``.

    ``coverage`` is the fraction of the item's tokens matched, and ``reparameterised`` flags replaced values. If a
    document matches only text common to many items, the shortest of them represents ``n_items`` items.
    """
    doc_quotations, matches = _find_quotations(docs, benchmark, config)
    return join_lookup(doc_quotations, matches, ["quotation"]).drop("quotation")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count ``n_items`` and the best match for each input row.

    The best match is the ``item_id`` with the highest ``coverage`` (lowest id on ties), with its ``reparameterised`` flag.
    """
    doc_quotations, matches = _find_quotations(docs, benchmark, config)
    sort_key = struct((-col("coverage")).alias("lack"), "item_id", "reparameterised")
    best_matches = matches.groupBy("quotation").agg(
        F.sum("n_items").alias("n_items"), F.min(sort_key).alias("best")
    )
    doc_matches = join_lookup(
        doc_quotations,
        best_matches.select("quotation", "n_items", "best.*"),
        ["quotation"],
    )
    doc_matches = doc_matches.withColumnsRenamed(
        {"doc_id": "found_id", "digest": "found_digest"}
    )
    keys = corpus.select_keyed_texts(docs).drop("text")
    return keys.join(
        doc_matches, expr("doc_id <=> found_id AND digest = found_digest"), "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(-lack, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def _changed_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` of each original whose id is still in ``docs`` but whose text has changed."""
    current_keys, original_keys = (
        corpus.select_keyed_texts(df).drop("text").distinct()
        for df in (docs, originals)
    )
    return corpus.settle(
        original_keys.subtract(current_keys).join(
            docs.select(corpus.id_column()).distinct(), "doc_id", "left_semi"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Removing passages from a text can leave an item's answer but too little of the item to detect. If ``originals`` is
    given, a modified document is therefore also dropped when the original with the same id contained an item.
    """
    search_texts = corpus.texts(docs)
    if originals is not None:
        changed_keys = _changed_originals(docs, originals)
        search_texts = search_texts.union(
            corpus.filter_by_keys(corpus.texts(originals), changed_keys, keep=True)
        )
    doc_quotations, matches = _find_quotations(search_texts, benchmark, config)
    matched_quotations = matches.select("quotation").distinct()
    contaminated_keys = corpus.settle(
        join_lookup(doc_quotations, matched_quotations, ["quotation"]).drop("quotation")
    )
    if originals is not None:
        derived_keys = (
            corpus.select_keyed_texts(docs)
            .drop("text")
            .join(contaminated_keys.intersect(changed_keys), "doc_id", "left_semi")
        )
        contaminated_keys = corpus.settle(contaminated_keys.union(derived_keys))
    return corpus.filter_by_keys(docs, contaminated_keys, keep=False)
