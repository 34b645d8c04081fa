"""Helpers for creating, unioning, repartitioning and collecting DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

# A task can sort, join and aggregate this many narrow rows within a few hundred MB.
TASK_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_parallelism(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive per row.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce them into few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame, row_count: int | None = None) -> int | None:
    """Return a partition count that limits each task to about `TASK_ROWS` rows.

    Counts `rows` unless `row_count` is given. AQE coalesces partitions by compressed size, but
    rows of ids take about 20x that in sorts and hash tables. It does retain one task per core,
    so when that is enough, this returns None and leaves the choice to AQE.
    """
    required_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / TASK_ROWS
    )
    shuffle_partitions = get_shuffle_partitions(rows)
    if required_partitions <= min(
        shuffle_partitions, rows.sparkSession.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, shuffle_partitions)


def repartition_by_keys(
    rows: DataFrame, partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by `keys` if `partitions_for` returned a count. AQE won't coalesce the result."""
    return rows if partitions is None else rows.repartition(partitions, *keys)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows, such as column declarations. Requires at least one row.

    Passing the rows as an Arrow table embeds them in the plan and avoids starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = [pa.array(column) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, struct_type.names), struct_type)


def digest(rows: DataFrame) -> str:
    """Return an order-independent, 16-digit hex checksum of `rows`, which must be distinct."""
    checksum = rows.selectExpr("bit_xor(xxhash64(*))").first()[0] or 0
    return f"{checksum % 2**64:016x}"


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `rows`, raising if there are more than `limit` before they exhaust driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected
