"""Rollups of the additive sales fact along its dimension hierarchies.

Sales are always pre-aggregated to the finest grain. Only these totals are expanded into the
coarser levels, so the raw sales rows are never replicated per level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hour,
    inline,
    lag,
    lit,
    make_date,
    pmod,
    struct,
    trunc,
)

from songmart.functions.bitmaps import bitmap_bit_mask, bitmap_bucket
from songmart.functions.calendar import month_start, second_of_day
from songmart.functions.money import MONEY_TYPE, zero_if_null, safe_divide
from songmart.operators.frames import repartition_by_keys
from songmart.periods import REPORT_YEARS
from songmart.plans.months import monthly_genre_totals
from songmart.plans.sales import sales_totals, sum_columns
from songmart.sources.shop import Shop

_LOCATION_COLUMNS = ("billing_country", "billing_state", "billing_city")


def additive_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of nationality, employee, genre and year.

    `summed_over` is the grouping ID, which distinguishes subtotals from null values. Its bits
    (8, 4, 2 and 1, in the order above) mark the dimensions that the row aggregates over.
    """
    dimensions = ("nationality", "employee_id", "genre_id", "year")
    measures = ("sale_count", "units", "revenue")
    return (
        sales_totals(Shop.open(spark, data_dir), *dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("summed_over"), *sum_columns(*measures))
        .select("summed_over", *dimensions, *measures)
    )


def additive_rollup(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("year", "media_type_id")
) -> DataFrame:
    """Roll up sales by the given dimensions, with subtotals and a grand total.

    `by` accepts the columns listed in `songmart.plans.sales`, coarsest first. Each row is grouped
    by the first `depth` columns and aggregates over the rest.
    """
    measures = ("sale_count", "units", "revenue")
    depth = len(by) - bit_count(grouping_id())
    return (
        sales_totals(Shop.open(spark, data_dir), *by)
        .rollup(*by)
        .agg(depth.alias("depth"), *sum_columns(*measures))
        .select("depth", *by, *measures)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dated sales by day, month, quarter, year and decade.

    Invoice and customer counts are exact. Invoices are pre-aggregated by day and customer bitmap
    bucket before being expanded into levels. Each bucket then has at most one row per day,
    regardless of sales volume, so a single task can aggregate all of its periods.
    """
    shop = Shop.open(spark, data_dir)
    measures = ("sale_count", "invoice_count", "units", "revenue")
    invoice_totals = (
        sales_totals(shop, "invoice_id", "customer_id", "day")
        .filter(col("day").isNotNull())
        .withColumns({"invoice_count": lit(1), "block": bitmap_bucket("customer_id")})
    )
    daily_totals = (
        repartition_by_keys(invoice_totals, shop.line_partitions, "block", "day")
        .groupBy("block", "day")
        .agg(
            *sum_columns(*measures),
            bit_or(bitmap_bit_mask("customer_id")).alias("buyers"),
        )
    )
    year = F.year("day")
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "quarter": trunc("day", "quarter"),
        "year": trunc("day", "year"),
        "decade": make_date(year - pmod(year, lit(10)), lit(1), lit(1)),
    }
    periods = (
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    )
    return (
        repartition_by_keys(daily_totals, shop.line_partitions, "block")
        .select(inline(array(*periods)), "block", "buyers", *measures)
        .groupBy("level", "period_start", "block")
        .agg(
            *sum_columns(*measures), bit_count(bit_or("buyers")).alias("customer_count")
        )
        .groupBy("level", "period_start")
        .agg(
            *sum_columns(
                "sale_count", "invoice_count", "customer_count", "units", "revenue"
            )
        )
    )


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for each of the 24 hours of the day.

    Invoices timestamped at exactly midnight are also counted separately, since midnight is usually
    a placeholder for a missing time.
    """
    hourly_totals = (
        sales_totals(Shop.open(spark, data_dir), "invoice_id", "invoice_date")
        .groupBy(hour("invoice_date").alias("hour"))
        .agg(
            *sum_columns("sale_count"),
            count("*").alias("invoice_count"),
            count_if(second_of_day("invoice_date") == 0).alias("midnight_invoices"),
            *sum_columns("revenue"),
        )
    )
    hours = spark.range(24, numPartitions=1).select(col("id").cast("int").alias("hour"))
    return (
        hours.join(hourly_totals, "hour", "left")
        .withColumn("revenue", zero_if_null("revenue"))
        .fillna(0)
    )


def billing_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, exact customer counts and revenue by billing country, state and city."""
    level = array(*map(lit, ("city", "state", "country")))[bit_count(grouping_id())]
    return (
        sales_totals(Shop.open(spark, data_dir), *_LOCATION_COLUMNS, "customer_id")
        .groupingSets(
            [_LOCATION_COLUMNS, _LOCATION_COLUMNS[:2], _LOCATION_COLUMNS[:1]],
            *_LOCATION_COLUMNS,
        )
        .agg(
            level.alias("level"),
            count_distinct("customer_id").alias("customer_count"),
            *sum_columns("sale_count", "revenue"),
        )
        .select("level", *_LOCATION_COLUMNS, "sale_count", "customer_count", "revenue")
    )


def genre_monthly_trend(
    spark: SparkSession, data_dir: str, years: range = REPORT_YEARS
) -> DataFrame:
    """Compute monthly revenue, market share, trailing three-month total and YoY change per genre.

    Every genre has a row for every month, so row-based window frames are safe. Window partition
    sizes are bounded by the number of months or genres.
    """
    monthly_totals = monthly_genre_totals(Shop.open(spark, data_dir), years)
    monthly_totals = monthly_totals.withColumn("revenue", zero_if_null("revenue"))
    genre_window = Window.partitionBy("genre_id").orderBy("month_no")
    return monthly_totals.select(
        "genre_id",
        month_start("month_no").alias("month_start"),
        "revenue",
        safe_divide(
            "revenue", F.sum("revenue").over(Window.partitionBy("month_no"))
        ).alias("share"),
        F.sum("revenue")
        .over(genre_window.rowsBetween(-2, 0))
        .alias("trailing_revenue"),
        (col("revenue") - lag("revenue", 12).over(genre_window))
        .cast(MONEY_TYPE)
        .alias("yearly_change"),
    )
