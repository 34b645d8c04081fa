"""Exact distinct counts of integers using 64-bit bitmaps.

Group by `bitmap_bucket`, aggregate with `count_distinct_in_bucket`, then sum over the buckets to
get the distinct count. Each ID sets one bit in its bucket, so duplicates have no effect, and
buckets are partially aggregated before the shuffle. Clustered IDs, such as an invoice's lines or
an album's tracks, are shuffled as a single row. Sparse IDs cost no more than with `count_distinct`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright


def bitmap_bucket(id_column: str) -> Column:
    """Return the bucket number for an ID. Each bucket covers 64 consecutive integers."""
    return shiftright(id_column, 6)


def bitmap_bit_mask(id_column: str) -> Column:
    """Return the single-bit mask for an ID within its bucket."""
    return expr(f"shiftleft(1L, int({id_column} & 63))")


def count_distinct_in_bucket(id_column: str) -> Column:
    """Count distinct non-null IDs in an aggregation grouped by `bitmap_bucket`."""
    return bit_count(bit_or(bitmap_bit_mask(id_column))).cast("long")
