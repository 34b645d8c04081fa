"""Gapless row numbers and exact ranks without shuffling all rows into a single partition."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    split,
    when,
)

from songmart.operators.frames import get_shuffle_partitions
from songmart.operators.joins import null_safe_join
from songmart.operators.ranking import first_per_group
from songmart.storage.scratch import Scratch

# `monotonically_increasing_id` puts the row index in this many low bits and the partition id above.
_ROW_BITS = 33

# Ranges per partition and sampled keys per range for `compute_range_boundaries`.
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 10

# Bucket width for `compute_cumulative_counts`. One task handles a bucket's distinct values:
# at most 1,000 integers, or 100,000 amounts with cent precision.
_VALUE_RANGE = 1000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    scratch: Scratch,
    first: int = 1,
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers in `order_by` order, starting at `first`.

    Rows are range-partitioned, sorted and materialized in `scratch` with their index within the
    partition. A row's number is that index plus the size of all earlier partitions. Only the
    partition sizes are collected. Range boundaries use all of `order_by`, so a hot value in the
    first column is spread across many partitions.

    `order_by` must have no ties, so that a task retried after an executor failure assigns the
    same numbers.
    """
    indexed = scratch.keep(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=first,
    )
    local_index = col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return indexed.select(
        (_long_array_literal(offsets)[partition_id] + local_index).alias(output_col),
        *df.columns,
    )


def compute_range_boundaries(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Sample boundary keys that split `df` into near-equal ranges, a few per shuffle partition."""
    sample_size = (
        get_shuffle_partitions(df) * _RANGES_PER_PARTITION * _SAMPLES_PER_RANGE
    )
    sample = df.select(*keys).sample(
        fraction=min(sample_size / max(df.count(), 1), 1.0), seed=0
    )
    return sorted(sample.dropna().collect())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def deduplicate_and_number_rows(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    boundaries: Sequence[Row],
    first: int = 1,
) -> DataFrame:
    """Deduplicate by `keys` and number the rows in key order, starting at `first`.

    Keys must be non-null integers with few duplicates each. `boundaries` come from running
    `compute_range_boundaries` on any materialized data with a similar key distribution. Nothing
    is written and `df` is computed once: a single shuffle by range is reused to deduplicate,
    count each range and number its rows.
    """
    partitioned = df.withColumn("_range", _range_index(keys, boundaries)).repartition(
        "_range"
    )
    # Ordering by all columns prevents column pruning, so Spark reuses the shuffle in both branches.
    deduplicated = first_per_group(
        partitioned, ["_range", *keys], df.drop(*keys).columns or keys
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        deduplicated.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(*keys))
    numbered = deduplicated.withColumn(output_col, local_row_number).join(
        broadcast(offsets), "_range", "left"
    )
    global_row_number = col("_offset") + col(output_col) + (first - 1)
    return numbered.select(global_row_number.alias(output_col), *df.columns)


def rank_distinct_values(
    df: DataFrame, value_col: str, bucket: Column, output_col: str
) -> DataFrame:
    """Rank rows from 1 by `value_col`, ascending with nulls last. Values must be distinct.

    Intended for values that fall into buckets of a known size, such as the seconds of a day.
    Unlike `add_row_numbers`, this writes nothing. `bucket` must be non-decreasing in the value.
    """
    ranked = _add_running_total(
        df.withColumn("_one", lit(1)), [], value_col, bucket, "_one"
    )
    return ranked.select(col("at_most").alias(output_col), *df.columns)


def compute_cumulative_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact cumulative distribution of numeric `value_col` within each `by` group.

    Returns one row per distinct value, with its frequency (`ties`), cumulative count (`at_most`)
    and group size (`total`), from which ranks and quantiles can be derived. Equal values are
    aggregated before the shuffle, so a hot value costs no more than any other.
    """
    histogram = df.groupBy(*by, value_col).agg(count("*").alias("ties"))
    return _add_running_total(
        histogram, by, value_col, floor(col(value_col) / _VALUE_RANGE), "ties"
    )


def _range_index(keys: Sequence[str], boundaries: Sequence[Row]) -> Column:
    """Count the sorted `boundaries` at or below the row's key, using binary search."""
    if not boundaries:
        return lit(0)

    def advance_index(index: Column, step: Column) -> Column:
        is_at_or_above = lit(True)
        for name, values in reversed(list(zip(keys, zip(*boundaries)))):
            boundary = get(_long_array_literal(values), index + step - 1)
            is_at_or_above = when(boundary == col(name), is_at_or_above).otherwise(
                boundary < col(name)
            )
        return when(is_at_or_above, index + step).otherwise(index)

    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    return coalesce(aggregate(lit(steps), lit(0), advance_index), lit(0))


def _long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array from a single string, which keeps planning fast for large arrays."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _add_running_total(
    df: DataFrame, by: Sequence[str], value_col: str, bucket: Column, weight_col: str
) -> DataFrame:
    """Add a running sum of `weight_col` ordered by `value_col`, using per-bucket sums and offsets.

    The window across buckets processes one aggregated row per bucket, never the input rows.
    """
    bucketed = df.withColumn("_bucket", bucket)
    cross_bucket_window = Window.partitionBy(*by).orderBy(asc_nulls_last("_bucket"))
    unbounded_window = cross_bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*by, "_bucket")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *by,
            "_bucket",
            (F.sum("_weight").over(cross_bucket_window) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(unbounded_window).alias("total"),
        )
    )
    local_running_total = F.sum(weight_col).over(
        Window.partitionBy(*by, "_bucket").orderBy(value_col)
    )
    return (
        null_safe_join(
            bucketed.withColumn("at_most", local_running_total),
            offsets,
            [*by, "_bucket"],
        )
        .withColumn("at_most", col("at_most") + col("_offset"))
        .drop("_bucket", "_offset")
    )
