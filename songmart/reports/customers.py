"""Customer reports: genre preferences, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, struct, when

from songmart.functions.calendar import is_before, month_start
from songmart.functions.money import MONEY_TYPE, zero_if_null, safe_divide
from songmart.operators.numbering import compute_cumulative_counts
from songmart.periods import AS_OF
from songmart.plans.sales import sale_counts, sales_totals, sales_with_duplicates
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

MAX_SCORE = 5


def customer_favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased genre and its share of their purchases."""
    genre_counts = sale_counts(Shop.open(spark, data_dir), "customer_id", "genre_id")
    genre_sort_key = struct(-col("sale_count"), "genre_id")
    return (
        genre_counts.filter(col("genre_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(genre_sort_key)["genre_id"].alias("genre_id"),
            F.max("sale_count").alias("sale_count"),
            safe_divide(F.max("sale_count"), F.sum("sale_count")).alias("share"),
            count("*").alias("genres_bought"),
        )
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Both windows run over distinct months, so partition size is bounded by the number of months
    regardless of purchase volume.
    """
    first_month = F.min("month_no").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return (
        sales_with_duplicates(Shop.open(spark, data_dir), "customer_id", "month_no")
        .filter(col("month_no").isNotNull())
        .distinct()
        .withColumn("first_month", first_month)
        .groupBy("first_month", "month_no")
        .agg(count("*").alias("active_customers"))
        .select(
            month_start("first_month").alias("cohort_month"),
            (col("month_no") - col("first_month")).alias("months_since"),
            "active_customers",
            cohort_size.alias("cohort_size"),
            safe_divide("active_customers", cohort_size).alias("retention"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spending before `as_of`.

    A score is 1 + floor(5 * the fraction of buyers with a strictly worse value), so ties get the
    same score. This needs only the four exact quintile boundaries of each metric, which avoids
    sorting the buyers.
    """
    shop = Shop.open(spark, data_dir).with_invoices_where(
        is_before("invoice_date", as_of)
    )
    buyers = Scratch(spark).keep(
        sales_totals(shop, "invoice_id", "customer_id", "day")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("day")).alias("recency_days"),
            count("*").alias("invoice_count"),
            zero_if_null(F.sum("revenue")).alias("spending"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("invoice_count"),
        "m_score": col("spending"),
    }
    metric_values = buyers.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    quintiles = _quintile_boundaries(metric_values.unpivot([], None, "score", "value"))
    scores = {
        name: sum(
            ((metric > boundary).cast("int") for boundary in quintiles.get(name, ())),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores)


def _quintile_boundaries(metric_values: DataFrame) -> dict[str, list]:
    """Return the discrete 20th, 40th, 60th and 80th percentiles of `value` for each `score`."""
    boundaries = (
        F.min(when(MAX_SCORE * col("at_most") >= quintile * col("total"), col("value")))
        for quintile in range(1, MAX_SCORE)
    )
    distribution = compute_cumulative_counts(metric_values, "value", by=["score"])
    return dict(distribution.groupBy("score").agg(array(*boundaries)).collect())
