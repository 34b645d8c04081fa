"""Jobs that build the five analysis views from the source tables and publish each by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from songmart.periods import AS_OF
from songmart.plans.star import LiveStar
from songmart.plans.views import publish_view
from songmart.sources.shop import Shop


def genre_track_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish units and revenue by genre and track name, ordered by revenue descending."""
    return publish_view(LiveStar(Shop.open(spark, data_dir)), "genre_track_sales_stats")


def employee_performance_stats(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish interactions and revenue per employee, including those with no activity."""
    return publish_view(
        LiveStar(Shop.open(spark, data_dir), as_of), "employee_performance_stats"
    )


def customer_engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases and spending per customer, ordered by spending descending."""
    return publish_view(
        LiveStar(Shop.open(spark, data_dir)), "customer_engagement_stats"
    )


def composer_performance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tracks sold, revenue and average revenue per composer, highest revenue first."""
    return publish_view(
        LiveStar(Shop.open(spark, data_dir)), "composer_performance_stats"
    )


def genre_yearly_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue by genre and year, ordered by year and then by revenue descending."""
    return publish_view(
        LiveStar(Shop.open(spark, data_dir)), "genre_yearly_revenue_stats"
    )
