"""Reproductions of the inflated legacy dashboard metrics, for reconciling with the current views.

See `songmart.plans.multiplied` for the cause of the inflation. Counts are 38-digit
decimals because they overflow 64-bit integers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from songmart.functions.money import line_amount, money_sum, safe_divide
from songmart.periods import AS_OF
from songmart.plans import views
from songmart.plans.multiplied import LegacyWeightedStar
from songmart.plans.sales import DEDUP_KEY, PRICING_COLUMNS
from songmart.sources.shop import Shop


def fact_sales_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy fact table in compact form: each line's `total` and number of `copies`."""
    weighted_sales = _weighted_sales(Shop.open(spark, data_dir))
    return weighted_sales.select(
        "invoice_line_id", line_amount().alias("total"), "copies"
    )


def genre_track_sales_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy units and revenue by genre and track name."""
    return views.genre_track_sales(LegacyWeightedStar(Shop.open(spark, data_dir)))


def employee_performance_as_written(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return legacy interactions and revenue per employee."""
    return views.employee_performance(
        LegacyWeightedStar(Shop.open(spark, data_dir), as_of)
    )


def customer_engagement_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy purchases and spending per customer."""
    return views.customer_engagement(LegacyWeightedStar(Shop.open(spark, data_dir)))


def composer_performance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy sales, revenue and average revenue per composer."""
    return views.composer_performance(LegacyWeightedStar(Shop.open(spark, data_dir)))


def genre_yearly_revenue_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy revenue by genre and year."""
    return views.genre_yearly_revenue(LegacyWeightedStar(Shop.open(spark, data_dir)))


def legacy_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sales and revenue with the legacy metrics for each year.

    `inflation` is the number of legacy rows per sale. It varies by year, so the legacy dashboards
    misstated the trend as well as the totals. Sales without a date have a null year.
    """
    return (
        _weighted_sales(Shop.open(spark, data_dir), "year")
        .groupBy("year")
        .agg(
            count("*").alias("sale_count"),
            money_sum(line_amount()).alias("revenue"),
            F.sum("copies").alias("legacy_rows"),
            money_sum(col("copies") * col("quantity") * col("unit_price")).alias(
                "legacy_revenue"
            ),
        )
        .withColumn("inflation", safe_divide("legacy_rows", "sale_count"))
    )


def _weighted_sales(shop: Shop, *columns: str) -> DataFrame:
    """Return one row per sale with `columns` and its legacy fact table row count (`copies`)."""
    lines = LegacyWeightedStar(shop).facts(*columns)
    return lines.groupBy(*DEDUP_KEY, *PRICING_COLUMNS, *columns).agg(
        F.sum("copies").alias("copies")
    )
