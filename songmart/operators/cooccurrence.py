"""Exact co-occurrence counts for frequent item pairs, for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from songmart.operators.frames import (
    partitions_for,
    repartition_by_keys,
    repartition_for_parallelism,
    union_by_name,
)
from songmart.operators.joins import lookup_join
from songmart.operators.ranking import top_n_per_group
from songmart.operators.salting import balanced_lookup
from songmart.storage.scratch import Scratch

# Approximate block size for pair generation. Baskets with more items are treated as large.
BLOCK_ITEMS = 512


def frequent_pairs(
    entries: DataFrame, min_count: int, scratch: Scratch, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the item pairs `a < b` that co-occur in at least `min_count` baskets.

    `together` is the co-occurrence count, and `count_a` and `count_b` are per-item basket counts.
    `entries(basket, item)` must be distinct. It is read several times, so it should be materialized.

    Two lossless pruning steps avoid expanding a basket into all its pairs. First, items in fewer
    than `min_count` baskets are dropped. Second, each item defers its `min_count - 1` largest
    baskets, if they are large: a frequent pair still co-occurs in another basket, so deferred
    baskets only need a lookup. A basket containing the whole catalog therefore generates no pairs.
    """
    item_counts = scratch.keep(
        entries.groupBy("item").count().filter(col("count") >= min_count)
    )
    basket_sizes = scratch.keep(_basket_sizes(entries))
    large_baskets = scratch.keep(basket_sizes.filter(col("size") > block_size))
    partitions = partitions_for(entries)
    frequent_entries = balanced_lookup(
        entries, item_counts.select("item"), "item", "basket", partitions
    )

    small_basket_entries = lookup_join(
        frequent_entries, large_baskets, "basket", "left_anti"
    )
    small_basket_pairs = _pairs_within_blocks(
        _collect_item_blocks(
            repartition_by_keys(small_basket_entries, partitions, "basket"), "basket"
        )
    )
    max_small_basket_pairs = _pair_count(basket_sizes.filter(col("size") <= block_size))
    if large_baskets.isEmpty():
        pairs = _repartition_and_count(small_basket_pairs, max_small_basket_pairs)
    else:
        large_basket_entries = scratch.keep(
            lookup_join(frequent_entries, large_baskets, "basket")
        )
        pairs = _add_large_basket_counts(
            small_basket_pairs,
            max_small_basket_pairs,
            large_basket_entries,
            min_count,
            block_size,
            scratch,
        )

    pairs = pairs.filter(col("together") >= min_count)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, item_counts.toDF(side, f"count_{side}"), side)
    return pairs.select("a", "b", "together", "count_a", "count_b")


def _add_large_basket_counts(
    small_basket_pairs: DataFrame,
    max_small_basket_pairs: int,
    large_basket_entries: DataFrame,
    min_count: int,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Count co-occurrences across `small_basket_pairs` and the pairs from large baskets."""
    deferred = top_n_per_group(
        large_basket_entries, ["item"], [desc("size"), "basket"], min_count - 1
    )
    entries_to_pair = (
        large_basket_entries.join(deferred, ["basket", "item"], "left_anti")
        .withColumn("blocks", ceil(col("size") / block_size))
        .withColumn("block", pmod(xxhash64("item"), "blocks"))
    )
    blocks = _collect_item_blocks(entries_to_pair, "basket", "blocks", "block")
    all_pairs = union_by_name(
        [small_basket_pairs, _pairs_within_blocks(blocks), _pairs_across_blocks(blocks)]
    )
    partial_counts = scratch.keep(
        _repartition_and_count(
            all_pairs,
            max_small_basket_pairs + _pair_count(_basket_sizes(entries_to_pair)),
        )
    )

    deferred = deferred.groupBy("item").agg(collect_list("basket"))
    candidates = partial_counts
    for side in ("a", "b"):
        candidates = lookup_join(candidates, deferred.toDF(side, f"aside_{side}"), side)
    deferred_pairs = candidates.withColumn(
        "basket", explode(array_union("aside_a", "aside_b"))
    )
    for side in ("a", "b"):
        basket_items = large_basket_entries.withColumnRenamed("item", side)
        deferred_pairs = lookup_join(
            deferred_pairs, basket_items, ["basket", side], "left_semi"
        )
    combined_counts = union_by_name(
        [partial_counts, _count_cooccurrences(deferred_pairs)]
    )
    return combined_counts.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _basket_sizes(entries: DataFrame) -> DataFrame:
    return entries.groupBy("basket").agg(count("*").alias("size"))


def _pair_count(basket_sizes: DataFrame) -> int:
    size = col("size")
    return int(basket_sizes.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0)


def _collect_item_blocks(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(sort_array(collect_list("item")).alias("items"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("place") + 2, F.size("items"))
    exploded = blocks.select("items", posexplode("items").alias("place", "a"))
    return exploded.select("a", explode(later_items).alias("b"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair items across the blocks of each basket, distributing the block pairs over all tasks."""
    replicated_blocks = (
        blocks.filter(col("block") < col("blocks") - 1)
        .withColumn("block", explode(sequence(col("block") + 1, col("blocks") - 1)))
        .select("basket", "block", col("items").alias("visitors"))
    )
    block_pairs = lookup_join(replicated_blocks, blocks, ["basket", "block"])
    return (
        repartition_for_parallelism(block_pairs, "basket", "block", get("visitors", 0))
        .select(explode("visitors").alias("visitor"), "items")
        .select("visitor", explode("items").alias("item"))
        .select(
            least("visitor", "item").alias("a"), greatest("visitor", "item").alias("b")
        )
    )


def _repartition_and_count(pairs: DataFrame, max_pairs: int) -> DataFrame:
    """Count pairs, repartitioning large inputs first because few pairs repeat within a task."""
    return _count_cooccurrences(
        repartition_by_keys(pairs, partitions_for(pairs, max_pairs), "a", "b")
    )


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))
