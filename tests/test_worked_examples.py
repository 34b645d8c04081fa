"""Check each report's schema and rows against hand-calculated results for the tiny shop dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.sql.types import StructType

from songmart.registry import JOBS
from tests.support.shops import sort_rows, write_export
from tests.support.tiny_shop import TINY_SHOP

MONEY = "decimal(38,2)"
COUNT = "decimal(38,0)"
PRICE = "decimal(10,2)"
TOTALS_SCHEMA = f"sale_count long, units long, revenue {MONEY}"


class Example(NamedTuple):
    """Expected schema and rows for a job run with `options` and filtered by `shown`."""

    columns: str
    rows: list[tuple]
    options: dict = {}
    shown: str = "true"


EXAMPLES = {
    # Two genres share a name, as do two tracks. Track 3 has no genre and track 4 has no amount.
    "genre_track_sales_stats": Example(
        f"genre string, track string, total_sales long, total_revenue {MONEY}",
        [("Rock", "Intro", 9, 8.05), (None, None, None, None)],
    ),
    "employee_performance_stats": Example(
        "employee_id long, age int, nationality string, total_interactions long, "
        f"total_revenue {MONEY}",
        [(1, 36, "Peru", 2, 2), (2, None, None, 0, None), (3, 26, "Chad", 5, 6.05)],
    ),
    "customer_engagement_stats": Example(
        f"customer_id long, nationality string, total_purchases long, total_spending {MONEY}",
        [(1, "Peru", 5, 6.05), (2, None, 2, 2), (3, "Peru", 2, 4.5)],
    ),
    # The average excludes null amounts, so it covers six of Ada's seven sales.
    "composer_performance_stats": Example(
        f"composer string, total_tracks_sold long, total_revenue {MONEY}, "
        f"avg_revenue_per_track {MONEY}",
        [("Ada", 7, 8.05, 1.34), ("", 1, 4.5, 4.5)],
    ),
    "genre_yearly_revenue_stats": Example(
        f"genre string, year int, total_revenue {MONEY}",
        [("Rock", 2021, 4.05), ("Rock", 2022, 4), (None, 2022, None)],
    ),
    # Join fan-out: invoice 1 matches two addresses, two invoices on date and two on time
    # (midnight). Invoice 3 fans out only on date. Line 1 is duplicated in the source.
    "fact_sales_as_written": Example(
        f"invoice_line_id long, total decimal(21,2), copies {COUNT}",
        [(1, 1, 16), (2, 1.05, 8), (3, 5, 1), (4, -1, 1), (5, None, 1)]
        + [(6, 2, 2), (7, None, 2), (8, 4.5, 1), (9, 0, 1)],
    ),
    "genre_track_sales_as_written": Example(
        f"genre string, track string, total_sales {COUNT}, total_revenue {MONEY}",
        [("Rock", "Intro", 34, 32.4), (None, None, None, None)],
    ),
    "employee_performance_as_written": Example(
        f"employee_id long, age int, nationality string, total_interactions {COUNT}, "
        f"total_revenue {MONEY}",
        [(1, 36, "Peru", 4, 4), (2, None, None, 0, None), (3, 26, "Chad", 27, 28.4)],
    ),
    "customer_engagement_as_written": Example(
        f"customer_id long, nationality string, total_purchases {COUNT}, total_spending {MONEY}",
        [(1, "Peru", 27, 28.4), (2, None, 4, 4), (3, "Peru", 2, 4.5)],
    ),
    "composer_performance_as_written": Example(
        f"composer string, total_tracks_sold {COUNT}, total_revenue {MONEY}, "
        f"avg_revenue_per_track {MONEY}",
        [("Ada", 31, 32.4, 1.12), ("", 1, 4.5, 4.5)],
    ),
    "genre_yearly_revenue_as_written": Example(
        f"genre string, year int, total_revenue {MONEY}",
        [("Rock", 2021, 28.4), ("Rock", 2022, 4), (None, 2022, None)],
    ),
    "legacy_inflation_report": Example(
        f"year int, sale_count long, revenue {MONEY}, legacy_rows {COUNT}, "
        f"legacy_revenue {MONEY}, inflation double",
        [
            (2021, 4, 4.05, 28, 28.4, 7),
            (2022, 3, 4, 3, 4, 1),
            (None, 2, 4.5, 2, 4.5, 1),
        ],
    ),
    "top_genres": Example(
        "position int, genre string, total_sales long",
        [(1, "Rock", 9), (2, None, None)],
    ),
    "top_composers": Example(
        f"position int, composer string, total_revenue {MONEY}, total_tracks_sold long",
        [(1, "Ada", 8.05, 7), (2, "", 4.5, 1)],
    ),
    "purchase_range": Example(
        "customer_count long, min_purchases long, median_purchases long, max_purchases long",
        [(3, 2, 2, 5)],
    ),
    "genre_year_pivot": Example(
        "genre string, "
        + ", ".join(f"revenue_{year} {MONEY}" for year in range(2021, 2026)),
        [("Rock", 4.05, 4, None, None, None), (None,) * 6],
    ),
    "additive_cube": Example(
        f"summed_over int, nationality string, employee_id long, genre_id long, year int, {TOTALS_SCHEMA}",
        [
            (3, "Peru", 30, None, None, 5, 6, 6.05),
            (3, "Peru", None, None, None, 2, 3, 4.5),
            (3, None, 10, None, None, 2, 3, 2),
            (13, None, None, 1, None, 4, 8, 8),
            (13, None, None, 2, None, 3, 1, 0.05),
            (13, None, None, 3, None, 1, None, None),
            (13, None, None, None, None, 1, 3, 4.5),
            (15, None, None, None, None, 9, 12, 12.55),
        ],
        shown="summed_over IN (3, 13, 15)",
    ),
    "additive_rollup": Example(
        f"depth int, year int, {TOTALS_SCHEMA}",
        [
            (0, None, 9, 12, 12.55),
            (1, None, 2, 3, 4.5),
            (1, 2021, 4, 5, 4.05),
            (1, 2022, 3, 4, 4),
        ],
        {"by": ["year"]},
    ),
    "calendar_rollup": Example(
        "level string, period_start date, sale_count long, invoice_count long, "
        f"customer_count long, units long, revenue {MONEY}",
        [
            ("decade", date(2020, 1, 1), 7, 3, 2, 9, 8.05),
            ("day", date(2021, 1, 5), 4, 2, 2, 5, 4.05),
            ("day", date(2022, 1, 31), 3, 1, 1, 4, 4),
            *(
                (level, date(2021, 1, 1), 4, 2, 2, 5, 4.05)
                for level in ("month", "quarter", "year")
            ),
            *(
                (level, date(2022, 1, 1), 3, 1, 1, 4, 4)
                for level in ("month", "quarter", "year")
            ),
        ],
    ),
    "sales_by_hour": Example(
        f"hour int, sale_count long, invoice_count long, midnight_invoices long, revenue {MONEY}",
        [
            (0, 4, 2, 1, 4.05),
            *((hour, 0, 0, 0, 0) for hour in range(1, 23)),
            (23, 3, 1, 0, 4),
        ],
    ),
    "billing_place_rollup": Example(
        "level string, billing_country string, billing_state string, billing_city string, "
        f"sale_count long, customer_count long, revenue {MONEY}",
        [
            ("city", "Peru", None, "Lima", 4, 2, 4.05),
            ("city", "Peru", None, None, 3, 1, 4),
            *(
                (level, "Peru", None, None, 7, 2, 8.05)
                for level in ("state", "country")
            ),
            *(
                (level, None, None, None, 2, 1, 4.5)
                for level in ("city", "state", "country")
            ),
        ],
    ),
    "genre_monthly_trend": Example(
        f"genre_id long, month_start date, revenue {MONEY}, share double, "
        f"trailing_revenue {MONEY}, yearly_change {MONEY}",
        [
            (2, date(2021, 1, 1), 1.05, 1.05 / 4.05, 1.05, None),
            (2, date(2021, 3, 1), 0, None, 1.05, None),
            (2, date(2021, 4, 1), 0, None, 0, None),
            (2, date(2022, 1, 1), -1, -0.25, -1, -2.05),
            (2, date(2022, 3, 1), 0, None, -1, 0),
            (2, date(2022, 4, 1), 0, None, 0, 0),
        ],
        shown="genre_id = 2 AND year(month_start) < 2023 AND month(month_start) IN (1, 3, 4)",
    ),
    "artist_album_revenue": Example(
        "album_id long, album_title string, artist_id long, artist_name string, units long, "
        f"revenue {MONEY}, artist_revenue {MONEY}, album_rank int",
        [
            (1, "Live", 1, "Band", 9, 8.05, 12.55, 1),
            (2, "Live", 1, "Band", 3, 4.5, 12.55, 2),
        ],
    ),
    "top_tracks_per_genre_year": Example(
        "genre_id long, year int, position int, track_id long, track_name string, units long",
        [
            (1, 2021, 1, 1, "Intro", 3),
            (1, 2022, 1, 1, "Intro", 5),
            (3, 2022, 1, 4, None, 0),
        ]
        + [(2, 2021, 1, 2, "Intro", 2), (2, 2022, 1, 2, "Intro", -1)],
    ),
    "whole_album_purchases": Example(
        "album_id long, track_count long, whole_invoices long, whole_customers long",
        [(1, 2, 3, 2), (3, 2, 0, 0)],
    ),
    "unsold_tracks": Example(
        "track_id long, track_name string, album_id long, playlist_count long",
        [(5, "Unsold", 3, 2)],
    ),
    "approx_heavy_tracks": Example(
        "track_id long, track_name string, estimated_sales long, all_sales long",
        [(1, "Intro", 4, 9), (2, "Intro", 3, 9)],
        {"one_in": 3},
    ),
    # Genres 1 and 2 are tied for the first two customers.
    "customer_favorite_genre": Example(
        "customer_id long, genre_id long, sale_count long, share double, genres_bought long",
        [(1, 1, 2, 0.4, 3), (2, 1, 1, 0.5, 2), (3, 1, 1, 1, 1)],
    ),
    "customer_cohort_retention": Example(
        "cohort_month date, months_since int, active_customers long, cohort_size long, "
        "retention double",
        [(date(2021, 1, 1), 0, 2, 2, 1), (date(2021, 1, 1), 12, 1, 2, 0.5)],
    ),
    "customer_rfm_scores": Example(
        f"customer_id long, recency_days int, invoice_count long, spending {MONEY}, "
        "r_score int, f_score int, m_score int",
        [(1, 1431, 2, 6.05, 3, 3, 3), (2, 1822, 1, 2, 1, 1, 1)],
    ),
    "approx_distinct_buyers": Example(
        "genre_id long, year int, sale_count long, buyers long",
        [
            (1, 2021, 2, 2),
            (1, 2022, 1, 1),
            (1, None, 3, 2),
            (3, 2022, 1, 1),
            (3, None, 1, 1),
        ],
        shown="genre_id != 2",
    ),
    "approx_similar_customers": Example(
        "customer_a long, customer_b long, shared_tracks long, similarity double",
        [(1, 2, 2, 2 / 3)],
        {"min_tracks": 2},
    ),
    "approx_invoice_quantiles": Example(
        f"billing_country string, invoice_count long, p50 {PRICE}, p90 {PRICE}, p99 {PRICE}",
        [("Peru", 2, 2.05, 4.01, 4.01), (None, 2, 1, 4.5, 4.5)],
    ),
    "tracks_bought_together": Example(
        "track_a long, track_b long, together long, baskets_a long, baskets_b long, lift double",
        [(1, 2, 3, 4, 3, 1)],
    ),
    "frequent_genre_sets": Example(
        "genre_ids string, set_size int, basket_count long",
        [("1", 1, 4), ("2", 1, 3), ("1,2", 2, 3)],
        {"min_baskets": 3},
    ),
    # Employees 10 and 20 report to each other.
    "manager_team_revenue": Example(
        f"employee_id long, team_size long, team_sales long, team_revenue {MONEY}",
        [(10, 3, 7, 8.05), (20, 3, 7, 8.05), (30, 1, 5, 6.05)],
    ),
    "playlist_profile": Example(
        "playlist_id long, playlist_name string, track_count long, total_length_ms long, "
        "genre_count long, artist_count long, main_genre_id long",
        [(1, "Mix", 2, 30, 2, 1, 1), (2, "Mix", 4, 80, 2, 2, 2)]
        + [(3, None, 2, 50, 1, 2, 2), (4, "New", 0, 0, 0, 0, None)],
    ),
    "playlist_reach_vs_sales": Example(
        "playlist_count long, track_count long, sold_tracks long, sale_count long, "
        f"revenue {MONEY}",
        [(0, 1, 1, 1, 0), (2, 4, 3, 8, 12.55)],
    ),
    # Playlist 2 has a Jaccard similarity of exactly 0.5 with each of two disjoint playlists.
    "playlist_overlap": Example(
        "playlist_a long, playlist_b long, shared_tracks long, all_tracks long, similarity double",
        [(1, 2, 2, 4, 0.5), (2, 3, 2, 4, 0.5)],
    ),
    "playlist_families": Example(
        "playlist_id long, family_id long, family_size long",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    ),
    "track_playlist_rank": Example(
        "track_id long, playlist_count long, score double",
        [(track_id, 2, 0.25) for track_id in (1, 2, 3, 5)],
    ),
    "fact_dropped_lines": Example(
        "invoice_line_id long, invoice_id long, track_id long, reason string, amount decimal(21,2)",
        [(10, 5, 5, "no_customer", 1), (11, None, 99, "no_invoice", 2)]
        + [(12, 4, 99, "no_track", None)],
    ),
    "invoice_total_reconciliation": Example(
        f"invoice_id long, recorded_total {PRICE}, line_count long, lines_total {MONEY}, "
        f"difference {MONEY}",
        [(2, 4.01, 3, 4, 0.01), (3, None, 2, 2, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example jobs concurrently and yield (schema, rows) futures keyed by job name."""
    data_dir = write_export(tmp_path_factory.mktemp("tiny"), **TINY_SHOP)

    def run_job(job: str, example: Example):
        df = JOBS[job](spark.newSession(), data_dir, **example.options)
        return df.schema.simpleString(), df.filter(example.shown).collect()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(run_job, job, example) for job, example in EXAMPLES.items()}
    pool.shutdown(cancel_futures=True)


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    def normalize_value(value):
        return round(float(value), 12) if isinstance(value, Decimal | float) else value

    return sort_rows(map(normalize_value, row) for row in rows)


@pytest.mark.parametrize("job", EXAMPLES)
def test_report_matches_expected_schema_and_rows(results, job):
    schema, rows = results[job].result()
    assert schema == StructType.fromDDL(EXAMPLES[job].columns).simpleString()
    assert normalize_rows(rows) == normalize_rows(EXAMPLES[job].rows)
