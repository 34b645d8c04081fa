"""Datasets for the dashboard charts, derived from the analysis views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    when,
)

from songmart.functions.calendar import is_in_years
from songmart.functions.money import money_sum
from songmart.operators.numbering import compute_cumulative_counts
from songmart.operators.ranking import top_n
from songmart.periods import REPORT_YEARS
from songmart.plans import views
from songmart.plans.sales import sale_counts
from songmart.plans.star import LiveStar
from songmart.sources.shop import Shop


def top_genres(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` genre names by units sold."""
    star = LiveStar(Shop.open(spark, data_dir))
    grouped_by_genre = views.with_genre(star, star.totals("genre_id")).groupBy("genre")
    genre_sales = grouped_by_genre.agg(F.sum("units").alias("total_sales"))
    return top_n(
        genre_sales, [desc_nulls_last("total_sales"), asc_nulls_last("genre")], count
    )


def top_composers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` composers by revenue, with their sale counts."""
    composers = views.composer_performance(LiveStar(Shop.open(spark, data_dir)))
    composer_totals = composers.select("composer", "total_revenue", "total_tracks_sold")
    return top_n(composer_totals, [desc_nulls_last("total_revenue"), "composer"], count)


def purchase_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count and the minimum, median and maximum purchases per buyer."""
    purchase_counts = sale_counts(Shop.open(spark, data_dir), "customer_id")
    is_at_least_median = 2 * col("at_most") >= col("total")
    return compute_cumulative_counts(purchase_counts, "sale_count").agg(
        coalesce(F.max("total"), lit(0)).alias("customer_count"),
        F.min("sale_count").alias("min_purchases"),
        F.min(when(is_at_least_median, col("sale_count"))).alias("median_purchases"),
        F.max("sale_count").alias("max_purchases"),
    )


def genre_year_pivot(
    spark: SparkSession, data_dir: str, years: range = REPORT_YEARS
) -> DataFrame:
    """Pivot revenue to a row per genre name and a column per year; missing revenue is null."""
    shop = Shop.open(spark, data_dir).with_invoices_where(
        is_in_years("invoice_date", years)
    )
    return (
        views.genre_yearly_revenue(LiveStar(shop))
        .groupBy("genre")
        .pivot("year", list(years))
        .agg(money_sum("total_revenue"))
        .toDF("genre", *(f"revenue_{year}" for year in years))
    )
