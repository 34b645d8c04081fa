"""Detect hot keys before a join and salt them to spread their rows across all tasks.

Adaptive query execution (AQE) measures skew in compressed bytes, so it underestimates keys with
similar rows and largely misses keys with duplicate rows. This module uses row counts instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from songmart.operators.frames import repartition_by_keys, get_shuffle_partitions
from songmart.operators.joins import lookup_join

# A key is hot if it reaches roughly this row count and this fraction of an average partition.
HOT_KEY_MIN_ROWS = 100_000
HOT_KEY_MIN_SHARE = 0.25

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLE_HITS = 50

# Using several salts per partition distributes the salts roughly evenly across partitions.
_SALTS_PER_PARTITION = 4


def hot_keys(
    rows: DataFrame,
    key: str,
    hot_rows: int = HOT_KEY_MIN_ROWS,
    partitions: int | None = None,
) -> list:
    """Return the hot values of `key`, most frequent first, possibly including null.

    Sampling affects only the query plan. `HOT_KEY_MIN_SHARE` limits the result to four keys per
    partition. `partitions` defaults to the session's shuffle partition count.
    """
    sample = rows.select(key).sample(fraction=min(_SAMPLE_HITS / hot_rows, 1.0), seed=0)
    frequent_keys = sample.groupBy(key).count().filter(col("count") >= _SAMPLE_HITS)
    if frequent_keys.isEmpty():
        return []
    samples_per_partition = sample.count() / (
        partitions or get_shuffle_partitions(rows)
    )
    hot_key_counts = frequent_keys.filter(
        col("count") >= HOT_KEY_MIN_SHARE * samples_per_partition
    )
    return [
        row[key]
        for row in sorted(hot_key_counts.collect(), key=lambda row: -row["count"])
    ]


def salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_values: Sequence,
    row_id_col: str,
    how: str = "inner",
    partitions: int | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run a `lookup_join` on `key` and `also_on`, salting `hot_values` by `row_id_col`.

    Dimension rows for hot keys are replicated once per salt. The result includes a `salt` column;
    an aggregation grouped by the join keys and `salt` needs no additional shuffle.
    """
    join_keys = [key, *also_on]
    if not hot_values:
        return lookup_join(rows, dimension, join_keys, how, partitions).withColumn(
            "salt", lit(0)
        )
    salt_count = _salt_count(
        key,
        hot_values,
        _SALTS_PER_PARTITION * (partitions or get_shuffle_partitions(rows)),
    )
    salted = rows.withColumn("salt", pmod(F.hash(row_id_col), salt_count))
    replicated = dimension.withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
    return lookup_join(salted, replicated, [*join_keys, "salt"], how, partitions)


def repartition_with_salt(
    rows: DataFrame, key: str, hot_values: Sequence, row_id_col: str, partitions: int
) -> DataFrame:
    """Repartition by `key` and a `salt` column that spreads `hot_values` by `row_id_col`."""
    salt = pmod(
        F.hash(row_id_col),
        _salt_count(key, hot_values, _SALTS_PER_PARTITION * partitions),
    )
    return repartition_by_keys(rows.withColumn("salt", salt), partitions, key, "salt")


def balanced_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id_col: str,
    partitions: int | None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run a `lookup_join` in balanced `partitions`. `rows` is sampled, so it should be materialized."""
    hot_values = hot_keys(rows, key, partitions=partitions) if partitions else []
    joined = salted_lookup(
        rows, dimension, key, hot_values, row_id_col, "inner", partitions, also_on
    )
    return joined.drop("salt")


def balanced_counts(
    rows: DataFrame,
    key: Sequence[str],
    partitions: int | None,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct row with its `count`, computed in balanced `partitions` by `key`.

    Only hot keys are pre-aggregated before the shuffle, so no scan holds all its rows in a hash
    table. Hot keys are sampled from `rows`, or from its materialized `sample_source` if given.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).count()

    if partitions is None:
        return count_occurrences(rows)
    key_hash = xxhash64(*key)
    hashes = (rows if sample_source is None else sample_source).select(
        key_hash.alias("hash")
    )
    hot_hashes = hot_keys(hashes, "hash", partitions=partitions)
    if not hot_hashes:
        return count_occurrences(repartition_by_keys(rows, partitions, *key))
    non_hot_rows = repartition_by_keys(
        rows.filter(~key_hash.isin(hot_hashes)), partitions, *key
    )
    return count_occurrences(non_hot_rows).unionByName(
        count_occurrences(rows.filter(key_hash.isin(hot_hashes)))
    )


def _salt_count(key: str, hot_values: Sequence, max_salts: int) -> Column:
    """Return the number of salts for each key, scaled down by its frequency rank.

    The n-th hottest key has at most 1/n of the rows and needs only that fraction of `max_salts`.
    This keeps dimension replication low, even with thousands of hot keys.
    """
    salt_count = lit(1)
    for rank in (2**power for power in range(len(hot_values).bit_length())):
        tier_values = hot_values[rank - 1 : 2 * rank - 1]
        is_in_tier = when(isnull(key), None in tier_values).otherwise(
            col(key).isin(*tier_values)
        )
        salt_count = when(is_in_tier, math.ceil(max_salts / rank)).otherwise(salt_count)
    return salt_count
