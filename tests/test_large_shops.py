"""At scale, shuffles by track, customer and day use more partitions as invoice lines grow."""

import re
from datetime import datetime
from functools import partial

import pytest

from songmart.operators.salting import hot_keys
from songmart.registry import JOBS
from songmart.sources.shop import Shop
from songmart.sql_specs import load_sql_spec
from songmart.storage.scratch import Scratch
from tests.support.odd_shop import make_edge_case_tables
from tests.support.plans import get_physical_plan
from tests.support.shops import rows_of, write_export
from tests.support.sql import assert_matches_sql

# Greater than the session's shuffle partition count.
TASKS = 11

# Patterns that identify each table's scan by its column list in the physical plan.
LINE_SCAN_PATTERN = r"invoice_id#\d+L,track_id#"
INVOICE_SCAN_PATTERN = r"invoice_id#\d+L,customer_id#"


def make_skewed_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with a hot customer and a hot track.

    The customer buys the track on 200 extra invoices, dated in a year that the reports cover.
    """
    tables = make_edge_case_tables()
    invoice, line = find_valid_sale(tables)
    invoice = {**invoice, "invoice_date": datetime(2024, 5, 1)}
    for new_id in range(10_000, 10_200):
        tables["invoices"].append({**invoice, "invoice_id": new_id})
        tables["invoice_lines"].append(
            {**line, "invoice_id": new_id, "invoice_line_id": new_id}
        )
    return tables


def find_valid_sale(tables: dict[str, list[dict]]) -> tuple[dict, dict]:
    """Return a dated invoice for an existing customer and a priced line for an existing track."""
    customer_ids = {row["customer_id"] for row in tables["shop_customers"]}
    track_ids = {row["track_id"] for row in tables["tracks"] if row.get("composer")}
    dated_invoices = (row for row in tables["invoices"] if row.get("invoice_date"))
    priced_lines = (
        row for row in tables["invoice_lines"] if row["quantity"] and row["unit_price"]
    )
    return (
        next(row for row in dated_invoices if row["customer_id"] in customer_ids),
        next(row for row in priced_lines if row["track_id"] in track_ids),
    )


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("busy"), **make_skewed_tables())


@pytest.fixture
def run_large(large_scale, monkeypatch):
    """Return a job runner that simulates a large dataset.

    The runner checks the result against the job's SQL spec and returns all its physical plans.
    """
    plans, original_keep = [], Scratch.keep

    def capture_plan_and_keep(scratch, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_keep(scratch, df, *args, **kwargs)

    def run_job(job: str, data_dir: str) -> str:
        result_df = JOBS[job](large_scale, data_dir)
        plans.append(get_physical_plan(result_df))
        assert_matches_sql(result_df.toArrow(), load_sql_spec(job), data_dir)
        return "".join(plans)

    monkeypatch.setattr(Scratch, "keep", capture_plan_and_keep)
    monkeypatch.setattr(Shop, "line_partitions", TASKS)
    monkeypatch.setattr(
        "songmart.sources.shop.hot_keys", partial(hot_keys, hot_rows=50)
    )
    return run_job


def find_shuffles(scan_pattern: str, plan: str) -> list[tuple[str, int]]:
    """Return (keys, partition count) for each hash shuffle downstream of the first matching scan."""
    nodes_by_depth = {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        nodes_by_depth = {
            level: node for level, node in nodes_by_depth.items() if level < depth
        } | {depth: line}
        if re.search(rf"FileScan parquet \[[^]]*{scan_pattern}", line):
            downstream_plan = re.sub(
                r"#\d+L?", "", "\n".join(reversed(nodes_by_depth.values()))
            )
            matches = re.findall(
                r"hashpartitioning\((.*), (\d+)\), [A-Z]", downstream_plan
            )
            return [(keys, int(count)) for keys, count in matches]
    return []


@pytest.mark.parametrize(
    "job",
    [
        "additive_rollup",
        "genre_monthly_trend",
        "genre_yearly_revenue_stats",
        "employee_performance_stats",
        "genre_year_pivot",
        "manager_team_revenue",
    ],
)
def test_coarse_aggregations_shuffle_by_track_only_once(run_large, busy_dir, job):
    shuffles = find_shuffles(LINE_SCAN_PATTERN, run_large(job, busy_dir))
    assert [count for keys, count in shuffles if "track_id" in keys] == [TASKS]


@pytest.mark.parametrize(
    "job",
    [
        "legacy_inflation_report",
        "genre_monthly_trend",
        "fact_sales_as_written",
    ],
)
def test_invoice_deduplication_shares_shuffle_with_customer_join(
    run_large, busy_dir, job
):
    shuffles = find_shuffles(INVOICE_SCAN_PATTERN, run_large(job, busy_dir))
    id_shuffles = [
        shuffle
        for shuffle in shuffles
        if shuffle[0].startswith(("customer_id", "invoice_id"))
    ]
    assert id_shuffles == [("customer_id, salt", TASKS), ("invoice_id, salt", TASKS)]


def test_hot_invoice_duplicates_are_preaggregated_and_still_counted(
    run_large, tmp_path
):
    tables = make_skewed_tables()
    tables["invoices"] += 200 * tables["invoices"][-1:]
    plan = run_large("legacy_inflation_report", write_export(tmp_path, **tables))
    preagg_shuffle, customer_shuffle, *_ = find_shuffles(INVOICE_SCAN_PATTERN, plan)
    assert preagg_shuffle[0].startswith("invoice_id, ") and customer_shuffle == (
        "customer_id, salt",
        TASKS,
    )


def test_track_totals_shuffle_by_track_once_without_hot_keys(
    run_large, odd_dir, monkeypatch
):
    monkeypatch.setattr(Shop, "hot_tracks", [])
    shuffles = find_shuffles(
        LINE_SCAN_PATTERN, run_large("artist_album_revenue", odd_dir)
    )
    assert [shuffle for shuffle in shuffles if "track_id" in shuffle[0]] == [
        ("track_id", TASKS)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "artist_album_revenue",
        "top_tracks_per_genre_year",
        "genre_track_sales_stats",
        "composer_performance_stats",
        "composer_performance_as_written",
        "playlist_reach_vs_sales",
        "top_composers",
    ],
)
def test_track_totals_use_salted_aggregation_for_hot_keys(run_large, busy_dir, job):
    shuffles = find_shuffles(LINE_SCAN_PATTERN, run_large(job, busy_dir))
    assert shuffles[1:3] == [("track_id, salt", TASKS), ("track_id", TASKS)]


def test_calendar_rollup_partitions_by_customer_block_before_expanding_levels(
    run_large, busy_dir
):
    *_, day_shuffle, block_shuffle, period_shuffle = find_shuffles(
        LINE_SCAN_PATTERN, run_large("calendar_rollup", busy_dir)
    )
    assert (day_shuffle, block_shuffle) == (("block, day", TASKS), ("block", TASKS))
    assert period_shuffle[0] == "level, period_start"


def test_forecast_shuffles_by_track_only_once(large_scale, busy_dir, monkeypatch):
    expected = rows_of(JOBS["genre_sales_forecast"](large_scale, busy_dir))
    monkeypatch.setattr(Shop, "line_partitions", TASKS)
    forecast_df = JOBS["genre_sales_forecast"](large_scale, busy_dir)
    shuffles = find_shuffles(LINE_SCAN_PATTERN, get_physical_plan(forecast_df))
    assert [count for keys, count in shuffles if "track_id" in keys] == [TASKS]
    assert rows_of(forecast_df) == expected != []
