"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples by FOIL gain and pruned on the other third. The
examples it covers are then removed, and the next rule is learned from the rest. See Cohen,
"Fast Effective Rule Induction" (1995).

Each step is one Spark aggregation over all remaining examples. Only histograms are collected.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log2, pmod, when, xxhash64

from songmart.storage.scratch import Scratch

# Log-scale histogram resolution. Candidate thresholds lie between adjacent bins.
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, features: Mapping[str, Column]) -> Column:
        return reduce(
            and_,
            (condition.holds(features) for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class _Tally(NamedTuple):
    """Counts of positive (`hits`) and negative (`misses`) examples."""

    hits: int
    misses: int

    def without(self, subset: "_Tally") -> "_Tally":
        return _Tally(self.hits - subset.hits, self.misses - subset.misses)

    def bits(self) -> float:
        """Return the number of bits needed to encode which examples are positive."""
        log_permutations = math.lgamma(self.hits + 1) + math.lgamma(self.misses + 1)
        return (math.lgamma(sum(self) + 1) - log_permutations) / math.log(2)


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression returning the text of the first matching rule, or null if none match."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    key: Column,
    min_precision: float = 0.8,
    min_positives: int = 2,
) -> list[Rule]:
    """Learn rules that select the `examples` whose `target` is true, ignoring null targets.

    `features` must be non-null, non-negative numbers. The hash of `key` assigns each example to the
    growing or pruning set. No rules are returned unless both classes are present.

    A rule must cover at least `min_positives` positives, reach `min_precision`, and pass a minimum
    description length (MDL) test. If it passes only the MDL test, the search continues without the
    examples it covers. Learning stops when the best rule does no better than chance.
    """

    def meets_thresholds(counts: _Tally) -> bool:
        return counts.hits >= max(min_positives, min_precision * sum(counts))

    columns = {name: col(name) for name in features}
    training_df = examples.filter(target.isNotNull()).select(
        *(value.cast("double").alias(name) for name, value in features.items()),
        target.alias("_target"),
        (pmod(xxhash64(key), lit(3)) == 0).alias("_prunes"),
    )
    rules = []
    with Scratch(examples.sparkSession) as scratch:
        search_df = uncovered_df = scratch.keep(training_df)
        search_counts = _count_labels(search_df)
        while (
            grown_rule := _grow_rule(search_df.filter("NOT _prunes"), columns)
        ).conditions:
            candidates = _prune_rule(grown_rule, search_df, columns)
            significant = [
                pair
                for pair in candidates
                if _is_significant(*pair, search_counts, len(columns))
            ]
            if not significant:
                break
            rule, counts = max(significant, key=lambda pair: meets_thresholds(pair[1]))
            # The rule will also apply to examples that were dropped from the search.
            if meets_thresholds(counts) and meets_thresholds(
                _count_labels(uncovered_df.filter(rule.holds(columns)))
            ):
                rules.append(rule)
                uncovered_df = uncovered_df.filter(~rule.holds(columns))
            search_df, search_counts = search_df.filter(
                ~rule.holds(columns)
            ), search_counts.without(counts)
    return rules


def _count_labels(examples: DataFrame) -> _Tally:
    return _Tally(*examples.agg(count_if("_target"), count_if(~col("_target"))).first())


def _is_significant(
    rule: Rule, covered: _Tally, overall: _Tally, num_features: int
) -> bool:
    """Check whether `rule` improves precision and saves more bits than it costs to encode (MDL).

    Each condition encodes a feature, a direction, and an example as its threshold. The last
    condition's threshold is implied by the number of `covered` examples.
    """
    if covered.hits * overall.misses <= covered.misses * overall.hits:
        return False
    num_conditions = len(rule.conditions)
    threshold_bits = (num_conditions - 1) * math.log2(sum(overall)) + math.log2(
        sum(covered)
    )
    saved_bits = overall.bits() - covered.bits() - overall.without(covered).bits()
    return saved_bits > num_conditions * math.log2(2 * num_features) + threshold_bits


def _grow_rule(examples: DataFrame, features: Mapping[str, Column]) -> Rule:
    """Greedily add conditions until there are no false positives or precision stops improving."""
    rule = Rule()
    while splits := list(
        _candidate_splits(
            _build_histogram(examples.filter(rule.holds(features)), features)
        )
    ):
        _, condition, false_positives = max(splits, key=lambda split: split[0])
        rule = Rule((*rule.conditions, condition))
        if not false_positives:
            break
    return rule


def _build_histogram(examples: DataFrame, features: Mapping[str, Column]) -> list[Row]:
    """Collect each feature's bins in ascending order. A log scale bounds the number of bins."""
    values_df = examples.unpivot("_target", list(features), "feature", "value")
    bins_df = values_df.groupBy(
        "feature", floor(log2("value") * _BINS_PER_DOUBLING)
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("_target").alias("hits"),
        count_if(~col("_target")).alias("misses"),
    )
    return sorted(bins_df.collect(), key=lambda row: (row.feature, row.low))


def _candidate_splits(
    histogram: Sequence[Row],
) -> Iterator[tuple[float, Condition, int]]:
    """Yield (score, condition, false positives) for each condition that improves precision.

    The score is the FOIL gain, boosted by the margin around the threshold as a fraction of the
    feature's range. On small samples, a narrow-margin split is often correct only by chance.
    """
    for feature, group in groupby(histogram, key=lambda row: row.feature):
        bins = list(group)
        total_pos = sum(row.hits for row in bins)
        total_neg = sum(row.misses for row in bins)
        base_precision = total_pos / (total_pos + total_neg)
        pos_below = neg_below = 0
        for lower, upper in pairwise(bins):
            pos_below += lower.hits
            neg_below += lower.misses
            threshold = (lower.high + upper.low) / 2
            margin = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
            for above, pos, neg in (
                (False, pos_below, neg_below),
                (True, total_pos - pos_below, total_neg - neg_below),
            ):
                if pos * total_neg > neg * total_pos:
                    gain = pos * math.log2(pos / (pos + neg) / base_precision)
                    yield gain * (1 + margin), Condition(feature, above, threshold), neg


def _prune_rule(
    rule: Rule, examples: DataFrame, features: Mapping[str, Column]
) -> list[tuple[Rule, _Tally]]:
    """Return every non-empty prefix of `rule`, ranked best first on the pruning set.

    Each prefix is paired with the label counts it covers across all `examples`.
    """
    prefixes = [Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions))]
    match_depth = sum(prefix.holds(features).cast("int") for prefix in prefixes)
    counts = examples.groupBy(match_depth, "_target", "_prunes").count().collect()

    def count_covered(
        prefix: Rule, target: bool, prune_flags: Sequence[bool] = (True, False)
    ) -> int:
        matched = (row for row in counts if row[0] >= len(prefix.conditions))
        return sum(
            count
            for _, label, flag, count in matched
            if label == target and flag in prune_flags
        )

    def score_prefix(prefix: Rule) -> int:
        return count_covered(prefix, True, [True]) - count_covered(
            prefix, False, [True]
        )

    # The pruning set is uninformative if it has no positives that the rule could cover.
    can_prune = count_covered(prefixes[0], True, [True])
    ranked = (
        sorted(prefixes, key=score_prefix, reverse=True)
        if can_prune
        else prefixes[::-1]
    )
    return [
        (prefix, _Tally(count_covered(prefix, True), count_covered(prefix, False)))
        for prefix in ranked
    ]
