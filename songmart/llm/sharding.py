"""Assign groups of rows to balanced shards using longest-processing-time-first (LPT) scheduling.

Groups are assigned, largest first, to the least loaded shard (Graham, 1969). A single heap does not
scale to a whole corpus, so the few large groups are assigned first. The rest are partitioned, and
each partition uses its own heap to correct its share of the imbalance left by the large groups.
"""

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    md5,
    spark_partition_id,
    unhex,
)

from songmart.llm.columns import unwrap_rows, wrap_rows
from songmart.llm.joins import salted_join
from songmart.llm.tasks import Batches, map_batches
from songmart.operators.frames import get_shuffle_partitions
from songmart.operators.numbering import add_row_numbers
from songmart.storage.scratch import Scratch

# A partition needs this many groups per shard to produce a balanced assignment.
_GROUPS_PER_SHARD = 16

# A group is large if this many groups of its size would exceed one partition's share of a shard.
_LARGE_GROUPS_PER_SHARD = 4


def assign_shards(
    docs: DataFrame,
    group_key: Column,
    size: Column,
    num_shards: int,
    max_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based `shard` and a consecutive 0-based `slot` within it to `docs(doc_id)`.

    Rows with the same `group_key` (string or binary) get the same shard and adjacent slots, ordered
    by `doc_id`. Total `size` is roughly equal across shards, unless a group exceeds a whole shard.

    Scheduling uses at most `max_partitions` partitions (default: the shuffle partition count) and
    is deterministic for a given value. At most 4 * shards * partitions groups can be large. Sizes
    are pre-aggregated before the shuffle and rows are numbered by range, so no task gets a whole shard.

    Null keys form one group, and a null size counts as 0. Duplicate rows each get a slot. Other
    columns pass through.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    scratch = Scratch(docs.sparkSession)
    digest = coalesce(unhex(md5(group_key)), lit(b""))
    rows = wrap_rows(docs, group=digest, size=coalesce(size.cast("long"), lit(0)))
    groups = scratch.keep(rows.groupBy("group").agg(F.sum("size").alias("size")))
    assignments = _assign_groups_to_shards(
        groups, num_shards, max_partitions or get_shuffle_partitions(docs), scratch
    )

    sharded = salted_join(
        rows.drop("size"), assignments.drop("size"), "group", "row.doc_id"
    )
    numbered = add_row_numbers(
        sharded, ["shard", "group", "row.doc_id"], "place", scratch, first=0
    )
    shard_offsets = dict(numbered.groupBy("shard").min("place").collect())
    offset = lit([shard_offsets.get(shard, 0) for shard in range(num_shards)])[
        col("shard")
    ]
    return unwrap_rows(
        numbered.withColumn("slot", col("place") - offset), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, max_partitions: int, scratch: Scratch
) -> DataFrame:
    """Add a `shard` column to `groups(group, size)`."""
    stats = groups.agg(count("*"), F.sum("size"), F.min("size")).fillna(0)
    num_groups, total_size, min_size = stats.first()
    num_partitions = max(
        min(num_groups // (num_shards * _GROUPS_PER_SHARD), max_partitions), 1
    )
    is_large = col("size") > total_size / (
        num_shards * num_partitions * _LARGE_GROUPS_PER_SHARD
    )

    large_groups = scratch.keep(
        _balance_within_partitions(
            groups.filter(is_large).repartition(1), [0] * num_shards, 0
        )
    )
    loads = dict(large_groups.groupBy("shard").sum("size").collect())
    initial_loads = [
        loads.get(shard, 0) / num_partitions for shard in range(num_shards)
    ]
    small_groups = groups.filter(~is_large).repartition(num_partitions, "group")
    return large_groups.union(
        _balance_within_partitions(
            small_groups, initial_loads, min_size * (1 - 1 / num_partitions)
        )
    )


def _balance_within_partitions(
    groups: DataFrame, initial_loads: Sequence[float], max_offset: float
) -> DataFrame:
    """Run LPT scheduling independently in each partition, starting from `initial_loads`.

    With identical starting loads, every partition would send its leftover groups to the same shards.
    To avoid this, each shard's load gets an offset of up to `max_offset`, rotated by partition id.
    """
    num_shards = len(initial_loads)

    def schedule_partition(batches: Batches) -> Batches:
        heap = []
        for batch in batches:
            if not heap:
                partition_id = batch["lane"][0].as_py()
                offsets = (
                    max_offset * ((shard + partition_id) % num_shards) / num_shards
                    for shard in range(num_shards)
                )
                heap = sorted(
                    (initial_loads[shard] + offset, shard)
                    for shard, offset in enumerate(offsets)
                )
            shard_ids = []
            for size in batch["size"].to_pylist():
                load, shard = heap[0]
                heapq.heapreplace(heap, (load + size, shard))
                shard_ids.append(shard)
            yield batch.drop_columns("lane").append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )

    sorted_groups = groups.sortWithinPartitions(desc("size"), "group")
    with_partition_id = sorted_groups.withColumn("lane", spark_partition_id())
    return map_batches(
        with_partition_id, schedule_partition, "group binary, size long, shard int"
    )
