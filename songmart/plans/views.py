"""The five analysis views, shared by all `Star` implementations.

Names are grouped by exact match, and null names form their own group. Sums ignore nulls.
"""

import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from songmart.functions.money import money_sum, rounded_mean
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import rank_distinct_values
from songmart.plans.star import Star

# Concurrent jobs in one session share temp view names, so publishing requires a lock.
PUBLISH_LOCK = threading.RLock()


def genre_track_sales(star: Star) -> DataFrame:
    """Aggregate units and revenue by genre name and track name."""
    track_sales = star.sold_tracks("track_name", "genre_id")
    return (
        with_genre(star, track_sales)
        .groupBy("genre", col("track_name").alias("track"))
        .agg(
            F.sum("units").alias("total_sales"),
            money_sum("revenue").alias("total_revenue"),
        )
    )


def employee_performance(star: Star, with_source_id: bool = False) -> DataFrame:
    """Aggregate sales by the customer's support employee, including employees with no sales.

    The output `employee_id` is the 1-based rank of the source id, matching the dashboard's
    labels. `with_source_id` adds the original id as `source_employee_id`.
    """
    source_id_columns = (
        [col("employee_id").alias("source_employee_id")] if with_source_id else []
    )
    return (
        numbered_employees(star)
        .join(star.totals("employee_id"), "employee_id", "left")
        .select(
            col("position").alias("employee_id"),
            col("employee_age").alias("age"),
            col("employee_nationality").alias("nationality"),
            coalesce("sale_count", lit(0)).alias("total_interactions"),
            col("revenue").alias("total_revenue"),
            *source_id_columns,
        )
    )


def customer_engagement(star: Star) -> DataFrame:
    """Return purchase count and total spending for each customer with at least one purchase."""
    return (
        star.totals("customer_id")
        .join(star.dimension("dim_customers"), "customer_id")
        .select(
            "customer_id",
            col("customer_nationality").alias("nationality"),
            col("sale_count").alias("total_purchases"),
            col("revenue").alias("total_spending"),
        )
    )


def composer_performance(star: Star) -> DataFrame:
    """Aggregate sale count, revenue and mean revenue per sale by composer.

    The track's full author string is treated as one composer; lists of names are not split.
    """
    return (
        star.sold_tracks("composer")
        .filter(col("composer").isNotNull())
        .groupBy("composer")
        .agg(
            F.sum("sale_count").alias("total_tracks_sold"),
            money_sum("revenue").alias("total_revenue"),
            rounded_mean(F.sum("revenue"), F.sum("priced_count")).alias(
                "avg_revenue_per_track"
            ),
        )
    )


def genre_yearly_revenue(star: Star) -> DataFrame:
    """Aggregate revenue by genre name and year, excluding sales with no date."""
    yearly_totals = with_genre(
        star, star.totals("genre_id", "year").filter(col("year").isNotNull())
    )
    return yearly_totals.groupBy("genre", "year").agg(
        money_sum("revenue").alias("total_revenue")
    )


def numbered_employees(star: Star) -> DataFrame:
    """Return the employee dimension with a 1-based `position` ordered by `employee_id`."""
    id_bucket = shiftright("employee_id", 16)
    return rank_distinct_values(
        star.dimension("dim_employees"), "employee_id", id_bucket, "position"
    )


def with_genre(star: Star, totals: DataFrame) -> DataFrame:
    """Add the genre name as `genre`, dropping rows with no matching `genre_id`."""
    genre_names = star.dimension("dim_genres").select(
        "genre_id", col("genre_name").alias("genre")
    )
    return lookup_join(totals, genre_names, "genre_id")


class View(NamedTuple):
    """A view definition: its DataFrame builder and the dashboard's SQL ORDER BY expression."""

    rows: Callable[[Star], DataFrame]
    order_by: str


# View definitions keyed by SQL view name.
VIEWS = {
    "genre_track_sales_stats": View(genre_track_sales, "total_revenue DESC"),
    "employee_performance_stats": View(employee_performance, "employee_id"),
    "customer_engagement_stats": View(customer_engagement, "total_spending DESC"),
    "composer_performance_stats": View(composer_performance, "total_revenue DESC"),
    "genre_yearly_revenue_stats": View(
        genre_yearly_revenue, "year, total_revenue DESC"
    ),
}


def publish_view(star: Star, name: str) -> DataFrame:
    """Create or replace the temp view `name` and return a DataFrame that selects from it."""
    view = VIEWS[name]
    df = view.rows(star)
    spark = df.sparkSession
    ordered = spark.sql(f"SELECT * FROM {{rows}} ORDER BY {view.order_by}", rows=df)
    with PUBLISH_LOCK:
        ordered.createOrReplaceTempView(name)
        return spark.sql(f"SELECT * FROM {name}")
