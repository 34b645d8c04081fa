"""Tracks, customers and playlist entries are scanned once, with partition counts scaled to size."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from songmart.operators import frames, salting
from songmart.registry import JOBS
from songmart.sources.shop import Shop
from songmart.sql_specs import load_sql_spec
from songmart.storage.scratch import Scratch
from tests.support.plans import get_physical_plan
from tests.support.shops import rows_of, write_export
from tests.support.sql import assert_matches_sql
from tests.test_large_shops import (
    TASKS,
    make_skewed_tables,
    find_valid_sale,
    find_shuffles,
)

# Patterns that identify each table's scan by its column list in the physical plan.
TRACK_SCAN_PATTERN = r"(?<=\[)track_id#"
CUSTOMER_SCAN_PATTERN = r"(?<=\[)customer_id#"
ENTRY_SCAN_PATTERN = r"playlist_id#\d+L,track_id#"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with 200 duplicates each of a sold track, its buyer and a playlist entry."""
    tables = make_skewed_tables()
    invoice, line = find_valid_sale(tables)
    sale = invoice | line
    for name, key in [("tracks", "track_id"), ("shop_customers", "customer_id")]:
        tables[name] += 200 * [
            next(row for row in tables[name] if row[key] == sale[key])
        ]
    entry = {
        "playlist_id": tables["playlists"][0]["playlist_id"],
        "track_id": line["track_id"],
    }
    tables["playlist_tracks"] += 200 * [entry]
    return write_export(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture
def run_large(large_scale, monkeypatch):
    """Return a job runner that treats all tables as large.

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
    monkeypatch.setattr("songmart.sources.shop.partitions_for", lambda _: TASKS)
    monkeypatch.setattr(salting, "hot_keys", partial(salting.hot_keys, hot_rows=50))
    return run_job


@pytest.mark.parametrize("crowded_key", ["id % 600", "0", "NULL"])
def test_balanced_counts_are_exact_and_evenly_partitioned(
    large_scale, monkeypatch, crowded_key
):
    monkeypatch.setattr(salting, "hot_keys", partial(salting.hot_keys, hot_rows=50))
    df = large_scale.range(9000).selectExpr(
        f"if(id < 3000, {crowded_key}, id % 2000) AS key"
    )
    counts_df = salting.balanced_counts(df, ["key"], TASKS)
    assert ("Union" in get_physical_plan(counts_df)) == (crowded_key != "id % 600")
    assert set(counts_df.collect()) == set(df.groupBy("key").count().collect())
    partition_sizes = [
        size for _, size in rows_of(counts_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == df.distinct().count()
        and max(partition_sizes) < 1.5 * 2000 / TASKS
    )


def test_skewed_counts_join_correctly_with_aqe_partition_coalescing(large_scale):
    large_scale.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    row_count = 3 * salting.HOT_KEY_MIN_ROWS
    df = large_scale.range(row_count).selectExpr("least(id, 99) AS key")
    counts_df = salting.balanced_counts(df, ["key"], frames.get_shuffle_partitions(df))
    joined_df = counts_df.join(large_scale.range(100).toDF("key"), "key")
    assert "Union" in get_physical_plan(joined_df)
    assert rows_of(joined_df) == [
        *((key, 1) for key in range(99)),
        (99, row_count - 99),
    ]


def test_track_partitions_scale_linearly_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 10)
    for num_partitions in (TASKS, 2 * TASKS):
        tables = {
            "invoice_lines": spark.range(1000),
            "tracks": spark.range(10 * num_partitions),
        }
        assert Shop(spark, tables.get).track_partitions == num_partitions


def test_track_deduplication_uses_fixed_size_partitions(run_large, crowded_dir):
    plan = run_large("genre_year_pivot", crowded_dir)
    assert find_shuffles(TRACK_SCAN_PATTERN, plan)[0] == ("track_id", TASKS)


def test_customer_deduplication_uses_fixed_size_partitions(run_large, crowded_dir):
    plan = run_large("genre_yearly_revenue_stats", crowded_dir)
    assert find_shuffles(CUSTOMER_SCAN_PATTERN, plan)[0] == ("customer_id", TASKS)


def assert_fixed_tasks_for_tracks_and_customers(plan: str) -> None:
    assert find_shuffles(TRACK_SCAN_PATTERN, plan)[0] == ("track_id", TASKS)
    assert find_shuffles(CUSTOMER_SCAN_PATTERN, plan)[0] == ("customer_id", TASKS)


def test_legacy_weights_count_duplicates_in_fixed_size_partitions(
    run_large, crowded_dir
):
    assert_fixed_tasks_for_tracks_and_customers(
        run_large("fact_sales_as_written", crowded_dir)
    )


def test_employee_performance_lookups_use_fixed_size_partitions(run_large, odd_dir):
    assert_fixed_tasks_for_tracks_and_customers(
        run_large("employee_performance_stats", odd_dir)
    )


def test_team_revenue_lookups_use_fixed_size_partitions(run_large, crowded_dir):
    assert_fixed_tasks_for_tracks_and_customers(
        run_large("manager_team_revenue", crowded_dir)
    )


def assert_single_pass_over_tracks(plan: str) -> None:
    assert len(re.findall(r"FileScan parquet \[track_id#", plan)) == 1
    assert find_shuffles(TRACK_SCAN_PATTERN, plan)[0] == ("track_id", TASKS)


def test_top_tracks_scans_tracks_once(run_large, odd_dir):
    assert_single_pass_over_tracks(run_large("top_tracks_per_genre_year", odd_dir))


def test_genre_track_sales_scans_tracks_once(run_large, odd_dir):
    assert_single_pass_over_tracks(run_large("genre_track_sales_stats", odd_dir))


@pytest.mark.parametrize("folder", ["odd_dir", "crowded_dir"])
def test_playlist_entry_counts_use_fixed_size_partitions(run_large, request, folder):
    plan = run_large("playlist_reach_vs_sales", request.getfixturevalue(folder))
    shuffles = find_shuffles(ENTRY_SCAN_PATTERN, plan)
    assert shuffles[0] == ("playlist_id, track_id", TASKS)
    assert {count for keys, count in shuffles if keys == "track_id"} == {TASKS}


def test_top_composers_scans_tracks_once(run_large, odd_dir):
    assert_single_pass_over_tracks(run_large("top_composers", odd_dir))


def test_forecast_lookups_use_fixed_size_partitions(large_scale, odd_dir, monkeypatch):
    expected = rows_of(JOBS["genre_sales_forecast"](large_scale, odd_dir))
    monkeypatch.setattr("songmart.sources.shop.partitions_for", lambda _: TASKS)
    forecast_df = JOBS["genre_sales_forecast"](large_scale, odd_dir)
    assert_fixed_tasks_for_tracks_and_customers(get_physical_plan(forecast_df))
    assert rows_of(forecast_df) == expected != []
