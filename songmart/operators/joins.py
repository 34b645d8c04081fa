"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from songmart.operators.frames import repartition_by_keys

# Approximate limit on how many rows a single row is matched against in one `fan_out` task.
TILE_ROWS = 1024


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `dimension` with one row per join key.

    Spark broadcasts the dimension if it is under the broadcast threshold. Otherwise both sides
    are shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks.

    AQE only does so if both sides come directly from a shuffle. A dimension that was just grouped
    by the key would reuse its partitioning and prevent the split. `greatest(key, key)` is a no-op
    that the planner cannot detect, which forces a separate shuffle of the dimension.

    If `partitions` is set, a shuffle join runs exactly that many tasks, with no coalescing or skew
    splitting, so hot keys must be salted. `df` adopts the partitioning of the dimension, which may
    still be broadcast.
    """
    join_keys = _normalize_join_keys(on)
    if how == "inner" and len(dimension.columns) == len(join_keys):
        # A semi join gives the same result and tells the planner that the join adds no rows.
        how = "left_semi"
    rekeyed = dimension.withColumns({key: greatest(key, key) for key in join_keys})
    return df.join(repartition_by_keys(rekeyed, partitions, *join_keys), join_keys, how)


def null_if_unknown(df: DataFrame, known_values: DataFrame, column: str) -> DataFrame:
    """Set `column` to null where its value is not in `known_values`, which must be distinct."""
    joined = lookup_join(
        df, known_values.select(column, col(column).alias("_known")), column, "left"
    )
    return joined.withColumn(column, col("_known")).select(*df.columns)


def fan_out(
    df: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    member_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted many-to-many inner join, for keys that may be hot on both sides.

    Such a join has small inputs and a large output, so AQE does not detect the skew. The
    `members` of a hot key are salted by `member_col` into buckets (tiles) of about `tile_rows`
    rows, and each row of `df` is replicated to every tile of its key.
    """
    join_keys = _normalize_join_keys(on)
    tiles_per_key = members.groupBy(*join_keys).agg(
        ceil(count("*") / tile_rows).alias("_tiles")
    )
    hot_keys = tiles_per_key.filter(col("_tiles") > 1)
    tile_count = coalesce("_tiles", lit(1))
    salted = lookup_join(members, hot_keys, join_keys, "left").withColumn(
        "_tile", pmod(xxhash64(member_col), tile_count)
    )
    replicated = lookup_join(df, hot_keys, join_keys, "left").withColumn(
        "_tile", explode(sequence(lit(0), tile_count - 1))
    )
    return (
        replicated.drop("_tiles")
        .join(salted.drop("_tiles"), [*join_keys, "_tile"])
        .drop("_tile")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the key columns of `left`."""
    right_aliases = {key: f"_other_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
