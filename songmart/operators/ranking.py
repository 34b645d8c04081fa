"""Top-N row selection, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark also applies a row number limit before the shuffle (for `n` up to 1000), so a hot group
    shuffles only `n` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn("_position", position).filter("_position = 1").drop("_position")
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, for data that is already partitioned by `keys`.

    On such data this takes one sort, which spills gracefully, while `distinct` builds two hash tables.
    """
    return first_per_group(df, keys, [lit(0)])


def top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `position`. Only these move to a single partition."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
