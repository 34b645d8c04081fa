"""Exact top-N item recommendations per owner, without an owner-item cross join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from songmart.operators.frames import (
    partitions_for,
    repartition_by_keys,
    repartition_for_parallelism,
)
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import add_row_numbers
from songmart.operators.ranking import top_n_per_group
from songmart.operators.salting import balanced_lookup
from songmart.storage.scratch import Scratch

_GROUP_KEY = ("kind", "shelf")

# Longer candidate ranges are split into chunks and exploded across multiple tasks.
_POSITIONS_PER_CHUNK = 4096


def recommend_unowned_items(
    owner_items: DataFrame, weights: Mapping[str, Column], top_n: int, scratch: Scratch
) -> DataFrame:
    """Return each owner's `top_n` unowned items as `(owner, position, item, kind, score)`.

    `owner_items(owner, item, ...)` must be deduplicated and materialized. Each key of `weights`
    names a nullable grouping column, such as genre. Candidates come from the groups in which the
    owner has at least one item. An item's score is its share of the group's rows times the grouping
    column's weight, an expression over `held` (the owner's item count in that group). The highest
    score across groups is used, and ties are broken by ascending item.

    Groups are sorted by popularity, so each is scanned only far enough to find `top_n` unowned
    items. Lower-ranked items cannot be in the owner's top N.
    """
    memberships = owner_items.select(
        "owner", "item", posexplode(array(*weights)).alias(*_GROUP_KEY)
    )
    ranked = _rank_items_by_popularity(memberships.dropna(), scratch)
    ranges = scratch.keep(
        _compute_candidate_ranges(
            memberships, ranked, array(*weights.values())[col("kind")], top_n
        )
    )
    candidate_count = ranges.agg(F.sum(col("last") - col("first") + 1)).first()[0] or 0
    partitions = partitions_for(ranges, max(candidate_count, owner_items.count()))
    item_positions = ranked.select("place", "kind", "item", "holders")
    owned = repartition_by_keys(
        owner_items.select("owner", "item"), partitions, "owner", "item"
    )

    score = col("worth") * col("holders")
    kind_scores = [
        F.max(when(col("kind") == i, score)).alias(name)
        for i, name in enumerate(weights)
    ]
    candidates = (
        balanced_lookup(
            _explode_ranges(ranges), item_positions, "place", "owner", partitions
        )
        .join(owned, ["owner", "item"], "left_anti")
        .groupBy("owner", "item")
        .agg(F.max(score).alias("score"), *kind_scores)
    )
    top_items = top_n_per_group(candidates, ["owner"], [desc("score"), "item"], top_n)
    kind = coalesce(*(when(col(name) == col("score"), name) for name in weights))
    return top_items.select("owner", "position", "item", kind.alias("kind"), "score")


def _rank_items_by_popularity(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank each group's items by owner count (`holders`), with `place` from `first` to `last`."""
    items = memberships.groupBy(*_GROUP_KEY, "item").agg(count("*").alias("holders"))
    items = add_row_numbers(
        items, [*_GROUP_KEY, desc("holders"), "item"], "place", scratch
    )
    group_stats = items.groupBy(*_GROUP_KEY).agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("holders").alias("total"),
    )
    return scratch.keep(lookup_join(items, group_stats, _GROUP_KEY))


def _compute_candidate_ranges(
    memberships: DataFrame, ranked: DataFrame, weight: Column, top_n: int
) -> DataFrame:
    """Compute the position range to scan and the score multiplier (`worth`) per owner and group."""
    # Most owners have few of a group's top 2 * top_n items, so that prefix has enough candidates.
    in_prefix = col("place") < col("first") + 2 * top_n
    max_skipped = when(col("at_front") <= top_n, col("at_front")).otherwise(col("held"))
    return (
        balanced_lookup(
            memberships,
            ranked,
            "item",
            "owner",
            partitions_for(memberships),
            also_on=_GROUP_KEY,
        )
        .groupBy("owner", "kind", "first", "last", "total")
        .agg(count("*").alias("held"), count_if(in_prefix).alias("at_front"))
        .select(
            "owner",
            (weight / col("total")).alias("worth"),
            "first",
            least("last", col("first") + max_skipped + top_n - 1).alias("last"),
        )
    )


def _explode_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `place` from `first` to `last`, inclusive."""
    chunk_starts = sequence("first", "last", lit(_POSITIONS_PER_CHUNK))
    chunks = repartition_for_parallelism(
        ranges.withColumn("first", explode(chunk_starts)), "owner", "first"
    )
    chunk_end = least("last", col("first") + _POSITIONS_PER_CHUNK - 1)
    return chunks.select(
        "owner", "worth", explode(sequence("first", chunk_end)).alias("place")
    )
