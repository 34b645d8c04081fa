"""Exact money arithmetic. Amounts stay decimals throughout; only ratios become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, signum, try_divide, when

MONEY_TYPE = "decimal(38,2)"
LARGE_COUNT_TYPE = "decimal(38,0)"


def line_amount() -> Column:
    """Return the invoice line total, or null if the quantity or unit price is null."""
    return (col("quantity") * col("unit_price")).cast("decimal(21,2)")


def money_sum(amount: str | Column) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(amount: str | Column) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to the cent, or null if `count` is null or 0.

    Ties round away from zero. Decimal division rounds to six places, and double rounding can be
    off by a cent. To avoid this, only exact divisions are used (thousands first, then cents), and
    the remainder determines the rounding.
    """
    count = nullif(count.cast(LARGE_COUNT_TYPE), lit(0))
    residual = total % (count * 1000)
    thousands = ((total - residual) / (count * 1000)).cast(LARGE_COUNT_TYPE)
    remainder = residual * 100 % count
    rounding = when(2 * F.abs(remainder) >= count, signum(total).cast("int")).otherwise(
        0
    )
    cents = (residual * 100 - remainder) / count + rounding
    return (thousands * 1000).cast(MONEY_TYPE) + (cents / 100).cast(MONEY_TYPE)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
