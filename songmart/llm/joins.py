"""Join corpus rows to their metadata while avoiding data skew and shuffles of document text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from songmart.operators.salting import hot_keys, salted_lookup

# Maximum number of 64-bit blocks in a Bloom filter. With five million keys, the false positive
# rate is about 1%.
FILTER_BLOCKS = 2**20


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per `key`, salting hot keys by `row_id`."""
    return salted_lookup(rows, lookup_df, key, hot_keys(rows, key), row_id).drop("salt")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is in `keys_df`, plus false positives, without shuffling `rows`.

    Broadcasts a Bloom filter of at most `FILTER_BLOCKS` rows regardless of the number of keys.
    More keys only increase the false positive rate.
    """
    # Cast first so that equal keys of different types have the same hash.
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType))
    block_id = pmod(key_hash, lit(FILTER_BLOCKS))
    mask = reduce(
        Column.bitwiseOR,
        (_bit_mask(shiftright(key_hash, shift)) for shift in (40, 46, 52, 58)),
    )
    bloom_df = keys_df.groupBy(block_id.alias("block")).agg(bit_or(mask).alias("bits"))
    might_contain = (bloom_df["block"] == block_id) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def _bit_mask(value: Column) -> Column:
    """Return a long with one bit set, at the position given by the lowest six bits of `value`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
