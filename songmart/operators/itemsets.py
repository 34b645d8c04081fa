"""Frequent itemset mining with joins and aggregations, extending itemsets one item at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from songmart.operators.frames import union_by_name
from songmart.operators.joins import lookup_join
from songmart.storage.scratch import Scratch


def frequent_itemsets(
    baskets: DataFrame, min_count: int, scratch: Scratch
) -> DataFrame:
    """Return the sets of `items` found in at least `min_count` baskets, with their support `count`.

    Each row of `baskets` represents `count` baskets with the same sorted, distinct `items`.

    Each frequent itemset is stored with the basket suffixes that follow its last item. Identical
    suffixes are aggregated, as in a prefix tree, but remain rows that can be spread across tasks.
    """
    empty_prefix = F.slice("items", 1, 0).alias("items")
    suffixes = baskets.select(empty_prefix, col("items").alias("rest"), "count")
    frequent_levels = []
    while not frequent_levels or not frequent_levels[-1].isEmpty():
        candidates = scratch.keep(
            suffixes.select("*", posexplode("rest").alias("place", "item"))
            .groupBy(
                array_append("items", col("item")).alias("items"),
                F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            )
            .agg(F.sum("count").alias("count"))
        )
        support_counts = candidates.groupBy("items").agg(F.sum("count").alias("count"))
        frequent_levels.append(
            scratch.keep(support_counts.filter(col("count") >= min_count))
        )
        suffixes = lookup_join(candidates, frequent_levels[-1].select("items"), "items")
    return union_by_name(frequent_levels)
