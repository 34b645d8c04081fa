"""Test column expressions with boundary values."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from songmart.functions import calendar
from songmart.functions.bitmaps import count_distinct_in_bucket, bitmap_bucket
from songmart.functions.money import line_amount, rounded_mean
from songmart.functions.text import extract_street
from songmart.operators.frames import create_literal_df
from songmart.plans.dimensions import date_columns


def test_mean_is_rounded_once_half_away_from_zero(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("0.01", 3),
        ("49999.99", 10**7),
        ("-123456789012345678901234567890.55", 10),
        ("999999999999999999999999999999999.99", 1),
        ("1000000000000000000000000.00", 2 * 10**26 + 1),
    ]
    rows = [(Decimal(total), Decimal(count)) for total, count in cases]
    means = create_literal_df(
        spark, rows, "total decimal(38,2), count decimal(38,0)"
    ).withColumn("mean", rounded_mean(col("total"), col("count")))
    for total, count, mean in means.collect():
        cents = int(abs(Fraction(total)) * 100 / int(count) + Fraction(1, 2))
        assert Fraction(mean) * 100 == (-cents if total < 0 else cents)


def test_mean_is_null_when_count_is_zero(spark):
    assert (
        spark.range(1).select(rounded_mean(lit(Decimal("0.00")), lit(0))).first()[0]
        is None
    )


def test_largest_line_amount_is_exact(spark):
    price, quantity = Decimal("99999999.99"), -(2**31)
    line = create_literal_df(
        spark, [(quantity, price)], "quantity int, unit_price decimal(10,2)"
    )
    assert line.select(line_amount()).first()[0] == quantity * price


def test_truncate_to_second_preserves_timestamp_in_dst_gap(spark):
    timestamps = [
        datetime(2021, 3, 14, 2, 30, 5, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    truncated = create_literal_df(spark, zip(timestamps), "t timestamp_ntz").select(
        calendar.truncate_to_second("t")
    )
    assert [row[0] for row in truncated.collect()] == [
        ts.replace(microsecond=0) for ts in timestamps
    ]


def test_century_and_decade_at_millennium_boundary(spark):
    dates = create_literal_df(
        spark, zip([date(2000, 12, 31), date(2001, 1, 1)]), "d date"
    )
    date_parts = dates.select(*date_columns("d")).select("century", "decade", "quarter")
    assert date_parts.collect() == [(20, 200, 4), (21, 200, 1)]


def test_age_counts_calendar_years(spark):
    birth_dates = create_literal_df(
        spark, [(datetime(1971, 12, 31),)], "born timestamp_ntz"
    )
    assert (
        birth_dates.select(calendar.age_in_year("born", date(2026, 1, 1))).first()[0]
        == 55
    )


def test_street_ends_at_the_first_space(spark):
    addresses = create_literal_df(
        spark, zip(["12 Elm Row", "Quay", " 7", "a\tb c", None]), "address string"
    )
    streets = [row[0] for row in addresses.select(extract_street("address")).collect()]
    assert streets == ["12", "Quay", "", "a\tb", None]


def test_bitmaps_count_distinct_ids_of_any_sign_and_size(spark):
    ids = [*range(-130, 130), *range(-70, 70, 3), -(2**63), 2**63 - 1, 2**63 - 1, None]
    buckets = create_literal_df(spark, zip(ids), "id long").groupBy(bitmap_bucket("id"))
    counts = buckets.agg(count_distinct_in_bucket("id").alias("ids"))
    assert counts.agg(F.sum("ids")).first()[0] == len(set(ids) - {None})
