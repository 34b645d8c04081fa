"""Streaming jobs converge to the batch result despite out-of-order data and restarts."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql.streaming import StreamingQuery

from songmart.sources.shop import Shop
from songmart.sql_specs import load_sql_spec
from songmart.storage.table import open_table
from songmart.streaming import albums, ingest, runner, totals, trending
from songmart.streaming.runner import read_table_stream
from tests.support.odd_shop import make_edge_case_tables
from tests.support.plans import get_physical_plan
from tests.support.shops import stage_csv_file, rows_of, write_table
from tests.support.sql import assert_matches_sql
from tests.support.stops import stopping_at

SALES_SQL = load_sql_spec("sales")
STREAMED_SALES_SQL = f"""
    SELECT invoice_line_id, invoice_id, invoice_date, customer_id, employee_id, track_id, quantity,
        amount AS total
    FROM ({SALES_SQL})"""
BATCH_COUNT = 3


class FileArrivalSimulator:
    """Deliver the edge-case dataset as batches of files, out of order and with duplicates."""

    def __init__(self, spark, base_dir, odd_dir):
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.shop = Shop.open(self.spark, odd_dir)
        self.output_dir = str(base_dir / "output")
        self._folder = base_dir
        self._tables = []

    def stream(self, table: str):
        (self._folder / table).mkdir()
        self._tables.append(table)
        return read_table_stream(self.spark, table, str(self._folder / table))

    def run(self, start_query: Callable[[], StreamingQuery], stop_at: str) -> None:
        """Restart the query for each batch of files.

        The second batch is interrupted at the `stop_at` write and then retried. Files in the last
        batch have their modification times backdated.
        """
        rows_by_table = make_edge_case_tables()
        for batch_id in range(BATCH_COUNT):
            for table in self._tables:
                path = self._folder / table / f"{batch_id}.parquet"
                write_table(path, table, rows_by_table[table][batch_id::BATCH_COUNT])
                if batch_id == BATCH_COUNT - 1:
                    os.utime(path, (0, 0))
            if batch_id == 1:
                with stopping_at(stop_at):
                    start_query().awaitTermination()
            start_query().awaitTermination()


@pytest.fixture
def arrivals(spark, tmp_path, odd_dir):
    return FileArrivalSimulator(spark, tmp_path, odd_dir)


def test_deduplication_aggregates_before_shuffle_and_emits_each_key_once(
    arrivals, tmp_path
):
    input_batches = [[7] * 30_000 + [1, 2], [7] * 30_000 + [2, 3], [1, 3, 7], [4]]
    for batch_id, ids in enumerate(input_batches):
        path = tmp_path / "lines" / f"{batch_id}.parquet"
        write_table(
            path, "invoice_lines", ({"invoice_line_id": n, "quantity": -n} for n in ids)
        )
        os.utime(path, (batch_id, batch_id))
    lines_df = read_table_stream(
        arrivals.spark, "invoice_lines", str(tmp_path / "lines"), max_batch_bytes=1
    )
    deduplicated_df = runner.deduplicate_stream(lines_df, "invoice_line_id")
    output_batches = []

    def collect_batch(batch: runner.MicroBatch) -> None:
        output_batches.append(rows_of(batch.rows.select("invoice_line_id", "quantity")))

    query = runner.start(
        deduplicated_df, collect_batch, arrivals.output_dir, every=None
    )
    query.awaitTermination()
    assert output_batches == [[(1, -1), (2, -2), (7, -7)], [(3, -3)], [], [(4, -4)]]
    pre_shuffle_plan = get_physical_plan(query).rpartition("Exchange")[2]
    assert "partial_first" in pre_shuffle_plan


def test_yearly_genre_revenue_matches_batch_view(spark, arrivals, odd_dir):
    lines_df = arrivals.stream("invoice_lines")
    arrivals.run(
        lambda: totals.start_genre_yearly_revenue(
            lines_df, arrivals.shop, arrivals.output_dir
        ),
        stop_at="genre_yearly_revenue",
    )
    actual_df = totals.genre_yearly_revenue(spark, arrivals.output_dir).read()
    assert_matches_sql(
        actual_df.toArrow(), load_sql_spec("genre_yearly_revenue_stats"), odd_dir
    )


def test_late_invoices_update_daily_billing(spark, arrivals, odd_dir):
    invoices_df = arrivals.stream("invoices")
    arrivals.run(
        lambda: totals.start_daily_billing(invoices_df, arrivals.output_dir),
        "daily_billing",
    )
    expected_sql = """
        SELECT invoice_date::DATE AS day, billing_country, count(*) AS invoice_count,
            sum(total) AS billed
        FROM (SELECT DISTINCT * FROM invoices) WHERE day IS NOT NULL GROUP BY ALL"""
    actual_df = totals.daily_billing(spark, arrivals.output_dir).read()
    assert_matches_sql(actual_df.toArrow(), expected_sql, odd_dir)


def test_customer_profiles_recover_from_failure_between_table_writes(
    spark, arrivals, odd_dir
):
    lines_df = arrivals.stream("invoice_lines")
    arrivals.run(
        lambda: totals.start_customer_engagement(
            lines_df, arrivals.shop, arrivals.output_dir
        ),
        stop_at="customer_profiles",
    )
    expected_sql = f"""
        SELECT customer_id, count(*) AS total_purchases, sum(amount) AS total_spending,
            count(DISTINCT track_id) AS distinct_tracks, min(invoice_date) AS first_purchase,
            max(invoice_date) AS last_purchase
        FROM ({SALES_SQL}) GROUP BY ALL"""
    actual_df = totals.customer_profiles(spark, arrivals.output_dir).read()
    assert_matches_sql(actual_df.toArrow(), expected_sql, odd_dir)


def test_late_invoice_lines_update_past_trending_windows(spark, arrivals, odd_dir):
    lines_df = arrivals.stream("invoice_lines")
    arrivals.run(
        lambda: trending.start_trending_tracks(
            lines_df, arrivals.shop, arrivals.output_dir, count=2
        ),
        stop_at="trending_tracks",
    )
    expected_sql = f"""
        SELECT date_trunc('week', invoice_date)::DATE - days AS window_start,
            row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id)
                AS position,
            track_id, count(*) AS sale_count
        FROM (SELECT *, unnest([0, 7, 14, 21]) AS days FROM ({SALES_SQL}) WHERE year IS NOT NULL)
        GROUP BY window_start, track_id QUALIFY position <= 2"""
    actual_df = trending.trending_tracks(spark, arrivals.output_dir).read()
    assert_matches_sql(actual_df.toArrow(), expected_sql, odd_dir)


def test_stale_album_update_does_not_overwrite_newer_one(spark, arrivals, odd_dir):
    updates_df = arrivals.stream("catalog_updates")
    arrivals.run(
        lambda: albums.start_album_upserts(
            updates_df, arrivals.shop, arrivals.output_dir
        ),
        stop_at="dim_albums",
    )
    expected_sql = f"""
        SELECT merged.* EXCLUDE outcome, changed_at AS last_changed_at, update_id AS last_update_id
        FROM ({load_sql_spec("albums_scd1_merge")}) merged
        LEFT JOIN ({load_sql_spec("latest_album_updates")}) USING (album_id)"""
    actual_df = albums.streamed_albums_table(spark, arrivals.output_dir).read()
    assert_matches_sql(actual_df.toArrow(), expected_sql, odd_dir)


def test_csv_backlog_is_processed_in_micro_batches(spark, tmp_path):
    for file_number in range(3):
        stage_dir = stage_csv_file(tmp_path / "stage", "genre", file_number, "1,Rock")
    ingest.start_csv_ingest(
        spark, stage_dir, str(tmp_path), max_batch_bytes=1
    ).awaitTermination()
    genres_table = open_table(spark, str(tmp_path), "genres")
    assert genres_table.read().count() == len(genres_table.current_folders()) == 3


def test_csv_header_is_skipped_per_file_when_file_numbers_collide(spark, tmp_path):
    stage_dir = stage_csv_file(tmp_path / "stage", "genre", 1, "1,Rock")
    (tmp_path / "stage" / "genre.csv").write_text("genre_id,genre_name\n2,Jazz\n")
    ingest.start_csv_ingest(spark, stage_dir, str(tmp_path)).awaitTermination()
    genres_df = open_table(spark, str(tmp_path), "genres").read()
    assert rows_of(genres_df) == [(1, 2, 1, "Rock"), (1, 2, 2, "Jazz")]
    assert open_table(spark, str(tmp_path), "quarantine").read().isEmpty()


def test_csv_records_are_ingested_exactly_once(spark, tmp_path):
    stage_dir = tmp_path / "stage"
    output_dir = str(tmp_path / "output")

    def run_ingest():
        ingest.start_csv_ingest(spark, str(stage_dir), output_dir).awaitTermination()

    stage_csv_file(stage_dir, "genre", 2, "1,Rock", "1,Rock", "")
    run_ingest()
    stage_csv_file(stage_dir, "genre", 1, "2,Jazz", header="anything")
    stage_csv_file(stage_dir, "artist", 1, "one,Nobody")
    with stopping_at("quarantine"):
        run_ingest()
    run_ingest()
    run_ingest()

    genres_df = open_table(spark, output_dir, "genres").read()
    assert rows_of(genres_df) == [
        (1, 2, 2, "Jazz"),
        (2, 2, 1, "Rock"),
        (2, 3, 1, "Rock"),
    ]
    counts = rows_of(ingest.ingest_counts(spark, output_dir))
    assert len(counts) == 11
    assert [row for row in counts if row[1:] != (0, 0)] == [
        ("artist", 0, 1),
        ("genre", 3, 1),
    ]
