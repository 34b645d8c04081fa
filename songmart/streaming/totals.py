"""Running totals that include late-arriving rows and never double-count duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from songmart.functions.calendar import day_of
from songmart.functions.money import line_amount, money_sum
from songmart.operators.changes import affected, unseen
from songmart.operators.frames import union_by_name
from songmart.operators.joins import null_safe_join
from songmart.plans import views
from songmart.plans.sales import PRICING_COLUMNS, deduplicated_sales, sum_columns
from songmart.plans.star import LiveStar
from songmart.sources.shop import Shop
from songmart.storage.table import Table, open_table
from songmart.streaming.runner import (
    MicroBatch,
    checkpoint_path,
    deduplicate_stream,
    start,
)


def daily_billing(spark: SparkSession, output_dir: str) -> Table:
    """Return the table maintained by `start_daily_billing`."""
    return open_table(spark, output_dir, "daily_billing", ["day", "billing_country"])


def start_daily_billing(
    invoices_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain invoice counts and totals by day and billing country.

    Days are derived from the wall-clock timestamp, independent of the session time zone. Each
    batch upserts only the affected days.
    """
    table = daily_billing(invoices_df.sparkSession, output_dir)
    dated_df = (
        invoices_df.withColumn("day", day_of("invoice_date"))
        .select("invoice_id", *table.key, "total")
        .filter(col("day").isNotNull())
    )

    def process_batch(batch: MicroBatch) -> None:
        agg_exprs = count("*").alias("invoice_count"), money_sum("total").alias(
            "billed"
        )
        delta_df = batch.scratch.keep(batch.arrived.groupBy(*table.key).agg(*agg_exprs))
        existing_df = table.read(before=batch.label, like=delta_df)
        combined_df = union_by_name(
            [null_safe_join(existing_df, delta_df, table.key, "left_semi"), delta_df]
        )
        table.upsert(
            combined_df.groupBy(*table.key).agg(
                *sum_columns("invoice_count", "billed")
            ),
            batch.label,
        )

    return start(
        deduplicate_stream(dated_df, "invoice_id"),
        process_batch,
        checkpoint_path(table),
        trigger_interval,
    )


def genre_yearly_revenue(spark: SparkSession, output_dir: str) -> Table:
    """Return the table maintained by `start_genre_yearly_revenue`."""
    return open_table(spark, output_dir, "genre_yearly_revenue", ["genre", "year"])


def start_genre_yearly_revenue(
    lines_df: DataFrame,
    shop: Shop,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain revenue by genre and year by summing the batch view's results across micro-batches."""
    table = genre_yearly_revenue(shop.spark, output_dir)

    def process_batch(batch: MicroBatch) -> None:
        delta_df = views.genre_yearly_revenue(LiveStar(shop.with_batch(batch.rows)))
        combined_df = union_by_name(
            [table.read(before=batch.label, like=delta_df), delta_df]
        )
        table.replace(
            combined_df.groupBy(*table.key).agg(*sum_columns("total_revenue")),
            batch.label,
        )

    return start(
        deduplicate_stream(lines_df, "invoice_line_id"),
        process_batch,
        checkpoint_path(table),
        trigger_interval,
    )


def customer_profiles(spark: SparkSession, output_dir: str) -> Table:
    """Return the table maintained by `start_customer_engagement`."""
    return open_table(spark, output_dir, "customer_profiles", ["customer_id"])


def start_customer_engagement(
    lines_df: DataFrame,
    shop: Shop,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain purchases, spending, distinct tracks and first and last purchase per customer.

    Purchased tracks are stored as rows in `customer_tracks` rather than as a set in streaming
    state, so there is no limit on the size of a customer's library.
    """
    profiles = customer_profiles(shop.spark, output_dir)
    customer_tracks = open_table(
        shop.spark, output_dir, "customer_tracks", ["customer_id", "track_id"]
    )

    def process_batch(batch: MicroBatch) -> None:
        sales_df = deduplicated_sales(
            shop.with_batch(batch.rows),
            *customer_tracks.key,
            "invoice_date",
            *PRICING_COLUMNS,
        )
        purchases_df = batch.scratch.keep(_aggregate_by_customer_and_track(sales_df))
        tracks_df = purchases_df.select(*customer_tracks.key)
        owned_tracks_df = customer_tracks.read(before=batch.label, like=tracks_df)
        new_tracks_df = customer_tracks.append(
            unseen(tracks_df, owned_tracks_df, customer_tracks.key), batch.label
        )
        delta_df = _merge_profiles(
            purchases_df, new_tracks_df.withColumn("distinct_tracks", lit(1))
        )
        existing_df = profiles.read(before=batch.label, like=delta_df)
        customer_ids_df = purchases_df.select(*profiles.key).distinct()
        profiles.upsert(
            _merge_profiles(
                affected(existing_df, customer_ids_df, profiles.key), delta_df
            ),
            batch.label,
        )

    return start(
        deduplicate_stream(lines_df, "invoice_line_id"),
        process_batch,
        checkpoint_path(profiles),
        trigger_interval,
    )


def _aggregate_by_customer_and_track(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy("customer_id", "track_id").agg(
        count("*").alias("total_purchases"),
        money_sum(line_amount()).alias("total_spending"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def _merge_profiles(*partial_dfs: DataFrame) -> DataFrame:
    """Merge partial profiles into one row per customer. Each input may omit metric columns."""
    return (
        union_by_name(partial_dfs)
        .groupBy("customer_id")
        .agg(
            *sum_columns("total_purchases", "total_spending", "distinct_tracks"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
