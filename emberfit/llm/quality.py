"""Document quality filtering with two base rules and a decision list learnt from labels, using only Spark SQL functions.

The base rules reject a text with fewer than 20 words, or with over 30% of its words in 8-word windows that occur
more than once. All statistics are computed per row, so no text is shuffled.

Null text is treated as empty: its counts are zero and the base rules reject it. Long texts are not truncated. Rows
are evaluated independently, including duplicates and rows with a null id. Null labels are ignored, and an id with
conflicting labels is treated as bad. Without valid labels only the base rules apply. Empty input returns no rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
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
from emberfit.llm.corpus import let
from emberfit.llm.decision_list import DecisionList, RuleLimits, learn_decision_list

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_CHAR_CLASS_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_marks": "[!?]",
}


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by repeatedly combining the hashes of shorter windows."""

    def make_combiner(step: int) -> Callable[[Column], Column]:
        def combine_hashes(hashes: Column) -> Column:
            count = size(hashes) - step
            left_hashes = F.slice(hashes, 1, count)
            right_hashes = F.slice(hashes, 1 + step, count)
            return zip_with(
                left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
            )

        return combine_hashes

    hashes, width = words, 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = let(hashes, make_combiner(step)), width + step
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. Windows are sorted by hash, then compared word by word."""

    def find_duplicate_positions(windows: Column) -> Column:
        def is_same(entry: Column, other: Column) -> Column:
            entry_words, other_words = (
                F.slice(words, window["place"] + 1, REPEAT_WINDOW)
                for window in (entry, other)
            )
            return (entry["hash"] == other["hash"]) & (entry_words == other_words)

        def has_duplicate(entry: Column, i: Column) -> Column:
            return is_same(entry, get(windows, i - 1)) | is_same(
                entry, get(windows, i + 1)
            )

        return sort_array(F.filter(windows, has_duplicate)["place"])

    def count_covered(positions: Column) -> Column:
        # The last window has no successor, and ``least`` skips that null.
        lengths = transform(
            positions,
            lambda pos, i: least(get(positions, i + 1) - pos, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda total, count: total + count)

    def count_repeats(hashes: Column) -> Column:
        windows = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("place"))
            )
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(windows, find_duplicate_positions), count_covered),
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, let(_window_hashes(words), count_repeats)
    ).otherwise(0)


def _with_counts(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of text counts. A generator expression keeps downstream filters from recomputing it."""
    text = corpus.text_column()

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        special_chars = parts["unusual"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        } | {
            name: regexp_count(special_chars, lit(pattern))
            for name, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    # Strip lowercase letters and spaces in one pass: they are most of the text and match no counted character class.
    special_chars = regexp_replace(text, "[a-z ]+", "")
    parts = struct(
        words.alias("words"), lines.alias("lines"), special_chars.alias("unusual")
    )
    return docs.withColumn(output_col, explode(transform(array(parts), compute_counts)))


def _features(counts: Column) -> Column:
    """Build the struct of features available to the learnt rules."""
    ratio_specs = {
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "mark_share": ("n_marks", "word_chars"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "chars_per_word": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratios = [
        (counts[num] / greatest(counts[den], lit(1))).alias(name)
        for name, (num, den) in ratio_specs.items()
    ]
    return struct(*ratios, counts["n_words"].alias("n_words"))


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``counts`` struct for each row."""
    return _with_counts(corpus.texts(docs), "counts").drop("text")


def learn_rules(
    statistics: DataFrame, labels: DataFrame, limits: RuleLimits = RuleLimits()
) -> DecisionList:
    """Learn rules that flag bad documents from ``text_statistics`` and all labels (``quality`` 0 is bad, 1 is good).

    The base rules take precedence, so sequential covering starts from the documents that pass them.
    """
    valid_labels = labels.select(corpus.id_column().alias("doc_id"), "quality").filter(
        "quality IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("positive")
    )
    labelled = statistics.filter(~_fails_base_rules(col("counts"))).join(
        doc_labels, "doc_id"
    )
    examples = corpus.settle(
        labelled.select(_features(col("counts")).alias("features"), "positive")
    )
    return learn_decision_list(examples, limits)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and the first matching learnt ``rule``, if any."""
    counts = col("counts")
    rule = rules.first_match(_features(counts))
    is_kept = ~_fails_base_rules(counts) & rule.isNull()
    return statistics.select(
        "doc_id",
        "counts.*",
        _fails_base_rules(counts).alias("base_failed"),
        is_kept.alias("kept"),
        rule.alias("rule"),
    )


def quality_report(
    docs: DataFrame, labels: DataFrame, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Learn rules from the labelled documents and apply them to all documents. The texts are read once."""
    statistics = corpus.settle(text_statistics(docs))
    return apply_quality_rules(statistics, learn_rules(statistics, labels, limits))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Return the documents that ``quality_report`` marks as kept, with all their columns."""
    statistics = corpus.settle(
        _with_counts(corpus.select_keyed_texts(docs), "counts").drop("text")
    )
    counts = col("counts")
    rule = learn_rules(statistics, labels, limits).first_match(_features(counts))
    return corpus.filter_by_keys(
        docs,
        statistics.filter(_fails_base_rules(counts) | rule.isNotNull()),
        keep=False,
    )
