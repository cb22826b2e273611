"""Learn an ordered list of threshold rules by sequential covering, using only DataFrame aggregations.

Each rule is grown on two thirds of the rows not covered by earlier rules, by adding the condition with the highest
FOIL gain, then pruned on the remaining third (Fürnkranz and Widmer, 1994; Cohen, 1995). All labeled rows are used.
Only histograms on a fixed logarithmic grid are collected to the driver, so the rules do not depend on partitioning.
"""

import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log10,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from emberfit.workspace import cached

# Histograms have 20 bins per power of ten, from 1e-4 to 1e10: at most 281 per feature.
_LEVELS_PER_DECADE = 20
_SMALLEST, _LARGEST = 1e-4, 1e10


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature >= threshold`` if ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        """Check whether a feature struct satisfies the condition."""
        return (operator.ge if self.above else operator.lt)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleLimits:
    """Maximum number of ``rules`` and of ``conditions`` per rule, to keep the list short. Unlimited by default."""

    rules: float = math.inf
    conditions: float = math.inf


def _covers(rule: Rule, features: Column) -> Column:
    return reduce(
        operator.and_, [condition.holds(features) for condition in rule], lit(True)
    )


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules. The first match classifies a row as positive; rows with no match are negative."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return each rule as a SQL predicate."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE WHEN`` over a feature struct that returns the first matching rule's description, or null."""
        case = when(lit(False), "")
        for rule, description in zip(self.rules, self.describe()):
            case = case.when(_covers(rule, features), description)
        return case


def _candidate_conditions(
    rows: DataFrame, feature_names: Sequence[str]
) -> Iterator[tuple[float, float, Condition]]:
    """Yield ``(FOIL gain in bits, gap between adjacent bins, condition)`` for each condition that splits the rows."""
    clipped = least(greatest("value", lit(_SMALLEST)), lit(_LARGEST))
    values = array(*[col("features")[name].cast("double") for name in feature_names])
    histogram = (
        rows.select("positive", posexplode(values).alias("feature", "value"))
        .groupBy("feature", floor(log10(clipped) * _LEVELS_PER_DECADE).alias("level"))
        .agg(count_if("positive").alias("hits"), count("*").alias("size"))
    )
    for feature, bins in itertools.groupby(
        sorted(histogram.collect()), key=lambda bin_: bin_.feature
    ):
        bins = list(bins)
        total_pos = sum(bin_.hits for bin_ in bins)
        total_rows = sum(bin_.size for bin_ in bins)
        pos_below = rows_below = 0
        for bin_, next_bin in itertools.pairwise(bins):
            pos_below = pos_below + bin_.hits
            rows_below = rows_below + bin_.size
            gap = [
                10 ** (level / _LEVELS_PER_DECADE)
                for level in (bin_.level + 1, next_bin.level)
            ]
            threshold = float(f"{sum(gap) / 2:.3g}")
            split_counts = {
                False: (pos_below, rows_below),
                True: (total_pos - pos_below, total_rows - rows_below),
            }
            for above, (num_pos, num_rows) in split_counts.items():
                gain = (
                    num_pos * math.log2(num_pos / num_rows * total_rows / total_pos)
                    if num_pos
                    else 0.0
                )
                yield gain, next_bin.level - bin_.level, Condition(
                    feature_names[feature], above, threshold
                )


def _grow_rule(
    rows: DataFrame, feature_names: Sequence[str], max_conditions: float
) -> Rule:
    """Greedily add conditions while the best gain exceeds the bits needed to encode the choice of candidate."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        candidates = list(
            _candidate_conditions(
                rows.filter(_covers(rule, col("features"))), feature_names
            )
        )
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0.0, 0, None)
        )
        if gain <= math.log2(len(candidates) + 1):
            break
        rule += (condition,)
    return rule


def _prune_rule(rows: DataFrame, rule: Rule) -> Rule:
    """Return the shortest prefix that scores best on the pruning set; empty if none is above 0 there and overall."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    row_score = when(col("positive"), 1).otherwise(-1)

    def score_prefixes(row_filter: Column) -> Column:
        covered = [row_filter & _covers(prefix, col("features")) for prefix in prefixes]
        return array(
            *[F.sum(when(condition, row_score).otherwise(0)) for condition in covered]
        )

    pruning_scores, overall_scores = rows.agg(
        score_prefixes(col("pruning")), score_prefixes(lit(True))
    ).first()
    valid_indices = [
        i for i in range(len(rule)) if pruning_scores[i] > 0 and overall_scores[i] > 0
    ]
    return (
        prefixes[max(valid_indices, key=lambda i: pruning_scores[i])]
        if valid_indices
        else ()
    )


def learn_decision_list(
    examples: DataFrame, limits: RuleLimits = RuleLimits()
) -> DecisionList:
    """Learn a decision list from ``features`` (a struct of non-null, non-negative numbers) and boolean ``positive``.

    The list is empty if either class is missing from the examples or no pattern is found.
    """
    feature_names = examples.schema["features"].dataType.names
    rules: list[Rule] = []
    in_pruning_set = pmod(xxhash64("features"), lit(3)) == 0
    with cached(
        examples.select("features", "positive", in_pruning_set.alias("pruning"))
    ) as uncovered:
        while len(rules) < limits.rules:
            grown_rule = _grow_rule(
                uncovered.filter("NOT pruning"), feature_names, limits.conditions
            )
            if not (rule := grown_rule and _prune_rule(uncovered, grown_rule)):
                break
            rules.append(rule)
            uncovered = uncovered.filter(~_covers(rule, col("features")))
    return DecisionList(tuple(rules))
