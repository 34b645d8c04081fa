"""Rank the best-selling tracks over sliding multi-week windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from songmart.operators.joins import lookup_join
from songmart.operators.ranking import top_n_per_group
from songmart.plans.sales import sale_counts, sum_columns
from songmart.sources.shop import Shop
from songmart.storage.table import Table, open_table
from songmart.streaming.runner import (
    MicroBatch,
    checkpoint_path,
    deduplicate_stream,
    start,
)


def trending_tracks(spark: SparkSession, output_dir: str) -> Table:
    """Return the rankings table maintained by `start_trending_tracks`."""
    return open_table(
        spark, output_dir, "trending_tracks", ["window_start", "position"]
    )


def start_trending_tracks(
    lines_df: DataFrame,
    shop: Shop,
    output_dir: str,
    trigger_interval: str | None = None,
    window_weeks: int = 4,
    count: int = 10,
) -> StreamingQuery:
    """Maintain the top `count` tracks per sliding window of `window_weeks` weeks.

    A window starts every Monday. Sales counts are stored per track and week rather than per
    window. Each batch appends its counts and re-ranks only the affected windows.
    """
    rankings = trending_tracks(shop.spark, output_dir)
    weekly_sales = open_table(shop.spark, output_dir, "weekly_track_sales")

    def rank_tracks(windowed_df: DataFrame) -> DataFrame:
        totals_df = windowed_df.groupBy("window_start", "track_id").agg(
            *sum_columns("sale_count")
        )
        top_tracks_df = top_n_per_group(
            totals_df, ["window_start"], [desc("sale_count"), "track_id"], count
        )
        return top_tracks_df.select(*rankings.key, "track_id", "sale_count")

    def process_batch(batch: MicroBatch) -> None:
        counts_df = sale_counts(shop.with_batch(batch.rows), "track_id", "week")
        delta_df = weekly_sales.append(counts_df.dropna(subset="week"), batch.label)
        weekly_sales_df = weekly_sales.read()
        windowed_df = _explode_windows(weekly_sales_df, window_weeks)
        if rankings.exists():
            thresholds_df = _window_thresholds(
                delta_df, rankings.read().filter(col("position") == count), window_weeks
            )
            candidates_df = batch.scratch.keep(
                _contenders(weekly_sales_df, thresholds_df, window_weeks)
            )
            windowed_df = lookup_join(
                windowed_df, candidates_df, ["window_start", "track_id"]
            )
        rankings.upsert(rank_tracks(windowed_df), batch.label)

    return start(
        deduplicate_stream(lines_df, "invoice_line_id"),
        process_batch,
        checkpoint_path(rankings),
        trigger_interval,
    )


def _explode_windows(df: DataFrame, window_weeks: int) -> DataFrame:
    """Explode each row into one row per window containing its `week`, adding `window_start`."""
    window_starts = array(
        *(date_sub("week", 7 * offset) for offset in range(window_weeks))
    )
    return df.withColumn("window_start", explode(window_starts))


def _window_thresholds(
    delta_df: DataFrame, last_ranked_df: DataFrame, window_weeks: int
) -> DataFrame:
    """Return each `week` of the windows with new sales, and the window's top-N threshold (`bar`).

    Counts only increase, so a track must at least match the last entry of a full ranking.
    """
    affected_windows_df = (
        _explode_windows(delta_df.select("week").distinct(), window_weeks)
        .select("window_start")
        .distinct()
    )
    week_starts = array(
        *(date_add("window_start", 7 * offset) for offset in range(window_weeks))
    )
    return affected_windows_df.join(last_ranked_df, "window_start", "left").select(
        "window_start",
        explode(week_starts).alias("week"),
        coalesce("sale_count", lit(0)).alias("bar"),
    )


def _contenders(
    weekly_sales_df: DataFrame, thresholds_df: DataFrame, window_weeks: int
) -> DataFrame:
    """Return the candidate tracks that could reach each window's threshold.

    To reach it, a track must sell at least threshold / `window_weeks` in one of the window's weeks.
    """
    # Both broadcasts are small: at most `window_weeks` rows per calendar week.
    return (
        weekly_sales_df.join(broadcast(thresholds_df), "week", "left_semi")
        .groupBy("week", "track_id")
        .agg(*sum_columns("sale_count"))
        .join(broadcast(thresholds_df), "week")
        .filter(col("sale_count") * window_weeks >= col("bar"))
        .select("window_start", "track_id")
        .distinct()
    )
