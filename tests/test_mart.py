"""Tests for full mart builds from an export, from CSV files, and after an interruption."""

from decimal import Decimal
from pathlib import Path

import pytest

from songmart.jobs import dashboard, etl, mart
from songmart.operators.frames import create_literal_df
from songmart.plans import views
from songmart.plans.star import StoredStar
from songmart.quality.audit import FACT_DIMENSIONS, mart_key_audit
from songmart.quality.duplicates import duplicate_report
from songmart.sql_specs import load_sql_spec
from songmart.storage.release import Release
from tests.support.shops import stage_csv_file, get_file_mtimes, rows_of, write_export
from tests.support.sql import assert_matches_sql, run_sql
from tests.support.stops import stopping_at


@pytest.fixture(scope="module")
def mart_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("mart"))
    mart.build_from_export(spark, odd_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def sql_user(spark, mart_dir):
    """Return a session with the mart's views registered, separate from the one that built it."""
    session = spark.newSession()
    mart.publish_views(mart.open_mart(session, mart_dir))
    return session


@pytest.mark.parametrize("name", [*mart.MART_TABLES, *views.VIEWS])
def test_tables_and_views_are_queryable_by_name(sql_user, odd_dir, name):
    assert_matches_sql(
        sql_user.sql(f"SELECT * FROM {name}").toArrow(), load_sql_spec(name), odd_dir
    )


@pytest.mark.parametrize(
    "view, order",
    [
        ("genre_track_sales_stats", lambda row: -row.total_revenue),
        ("employee_performance_stats", lambda row: row.employee_id),
        ("customer_engagement_stats", lambda row: -row.total_spending),
        ("composer_performance_stats", lambda row: -row.total_revenue),
        ("genre_yearly_revenue_stats", lambda row: (row.year, -row.total_revenue)),
    ],
)
def test_views_are_sorted_in_dashboard_order(sql_user, view, order):
    sort_keys = [
        order(row) for row in sql_user.table(view).collect() if row[-1] is not None
    ]
    assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)


def test_catalog_views_persist_across_sessions(spark, mart_dir, odd_dir):
    release_dir = Path(mart.open_mart(spark, mart_dir).path)
    mtimes_before = get_file_mtimes(release_dir)
    for _ in range(2):
        published_df = mart.publish_to_catalog(spark.newSession(), mart_dir)
    assert get_file_mtimes(release_dir) == mtimes_before
    assert published_df.count() == len(mart.MART_TABLES) + len(views.VIEWS)
    for name in ("fact_sales", "composer_performance_stats"):
        df = spark.newSession().table(f"analysis.{name}")
        assert_matches_sql(df.toArrow(), load_sql_spec(name), odd_dir)


def test_dashboard_from_mart_matches_dashboard_from_source(
    spark, mart_dir, odd_dir, tmp_path
):
    charts_df = dashboard.dashboard_from_mart(spark, mart_dir, str(tmp_path))
    assert_matches_sql(charts_df.toArrow(), load_sql_spec("dashboard_refresh"), odd_dir)


def test_view_verification_is_unaffected_by_concurrent_replacement(
    spark, odd_dir, monkeypatch
):
    session = spark.newSession()

    def publish_then_replace_view(star, name):
        df = views.publish_view(star, name)
        df.limit(0).createOrReplaceTempView(name)
        return df

    monkeypatch.setattr(mart, "publish_view", publish_then_replace_view)
    summary_df = mart.publish_analysis_views(session, odd_dir)
    assert_matches_sql(
        summary_df.toArrow(), load_sql_spec("publish_analysis_views"), odd_dir
    )


def test_employee_view_can_include_source_id(spark, mart_dir):
    employees = views.employee_performance(
        StoredStar(mart.open_mart(spark, mart_dir)), True
    ).collect()
    assert (employees[0].employee_id, employees[0].source_employee_id) == (1, -(2**63))


def test_fact_foreign_keys_match_exactly_one_dimension_row(spark, mart_dir):
    audit_df = mart_key_audit(spark, mart_dir).select(
        "dimension", "repeated_keys", "orphaned_sales"
    )
    assert rows_of(audit_df) == sorted((name, 0, 0) for name in FACT_DIMENSIONS)


def test_audit_detects_corrupt_dimension(spark, mart_dir, tmp_path):
    valid_release = mart.open_mart(spark, mart_dir)
    corrupt_release = Release.begin(spark, str(tmp_path))
    corrupt_release.write(
        "dim_tracks",
        lambda: create_literal_df(spark, [(0,), (0,), (999,)], "track_id long"),
    )
    for name in (*FACT_DIMENSIONS, "fact_sales"):
        corrupt_release.write(name, lambda: valid_release.read(name))
    corrupt_release.publish()
    track_audit = (
        mart_key_audit(spark, str(tmp_path)).filter("dimension = 'dim_tracks'").first()
    )
    assert (
        track_audit.row_count,
        track_audit.unused_rows,
        track_audit.repeated_keys,
    ) == (3, 1, 1)
    assert (
        track_audit.orphaned_sales
        == valid_release.read("fact_sales").filter("track_id != 0").count()
    )


def test_duplicate_report_detects_conflicting_rows(spark, tmp_path):
    exact_duplicates = [{"customer_id": 1, "city": "Oslo"}] * 3
    conflicting_rows = [
        {"customer_id": 2, "city": "Bern"},
        {"customer_id": 2, "state": "Bern"},
    ]
    report_df = duplicate_report(
        spark,
        write_export(tmp_path, shop_customers=exact_duplicates + conflicting_rows),
    )
    assert rows_of(report_df.filter("row_count > 0")) == [
        ("shop_customers", 5, 2, 2, 1, 3)
    ]


def test_interrupted_rebuild_stays_unpublished_and_resumes(
    spark, odd_dir, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    source_mtimes = get_file_mtimes(Path(odd_dir))
    previous_release = mart.build_from_export(spark, empty_dir, output_dir)
    with stopping_at("fact_sales"):
        mart.build_from_export(spark, odd_dir, output_dir)
    assert mart.open_mart(spark, output_dir).path == previous_release.path

    mtimes_before_restart = get_file_mtimes(tmp_path)
    mart.build_from_export(spark, odd_dir, output_dir)
    new_files = get_file_mtimes(tmp_path).keys() - mtimes_before_restart.keys()
    assert not any("/dim_" in str(path) for path in new_files)
    assert get_file_mtimes(Path(odd_dir)) == source_mtimes
    expected_sql = f"""
        SELECT year, count(*) AS sale_count, count(*) AS distinct_ids,
            sum(quantity) AS units, sum(amount) AS revenue
        FROM ({load_sql_spec("sales")}) GROUP BY year"""
    totals_df = mart.control_totals(mart.open_mart(spark, output_dir))
    assert_matches_sql(totals_df.toArrow(), expected_sql, odd_dir)


def test_export_version_changes_when_file_changes(spark, tmp_path):
    initial_version = mart.get_export_version(spark, write_export(tmp_path))
    assert mart.get_export_version(spark, str(tmp_path)) == initial_version
    assert (
        mart.get_export_version(spark, write_export(tmp_path, genres=[{"genre_id": 1}]))
        != initial_version
    )


def test_full_etl_run_recovers_from_interruption(spark, tmp_path):
    stage = tmp_path / "stage"
    mart_dir = str(tmp_path / "mart")
    stage_csv_file(stage, "genre", 1, "1,Rock", "NULL,Nameless")
    stage_csv_file(stage, "genre", 2, "1,Renamed")
    stage_csv_file(stage, "album", 1, "1,Old title,1")
    stage_csv_file(stage, "album", 2, '1,"New, title",1')
    stage_csv_file(stage, "track", 1, "1,Song,1,1,1,,1,1,0.99")
    stage_csv_file(stage, "customer", 1, "1" + "," * 12)
    stage_csv_file(
        stage,
        "invoice",
        1,
        "1,1,2021-05-01 10:00:00,,,,,,9",
        "2,9,2021-05-01 10:00:00,,,,,,9",
    )
    stage_csv_file(
        stage, "invoiceline", 1, "1,1,1,0.99,2", "1,1,1,5.00,1", "2,2,1,0.99,1"
    )
    stage_csv_file(stage, "invoiceline", 2, "3,1,1,0.99,1", "4,1,1,free,1")
    with stopping_at("fact_sales"):
        etl.etl_full_run(spark, str(stage), mart_dir)
    stage_csv_file(stage, "invoiceline", 3, "delivered after the stop")
    revenue_df = etl.etl_full_run(spark, str(stage), mart_dir)

    assert rows_of(revenue_df) == [("Rock", 2021, Decimal("1.98"))]
    assert len(list(Path(mart_dir).iterdir())) == 1
    release = mart.open_mart(spark, mart_dir)
    assert rows_of(release.read("dim_albums")) == [(1, "New, title", 1)]
    rejected_df = release.read(etl.REJECTED_FILES).select(
        "file_kind", "file_no", "first_bad_line"
    )
    assert rows_of(rejected_df) == [("invoiceline", 2, 3), ("invoiceline", 3, 2)]


def test_legacy_weights_match_join_fanout(odd_dir):
    fanout_sql = """
        SELECT invoice_line_id, count(*) AS copies
        FROM invoice_lines JOIN tracks USING (track_id)
        JOIN invoices own USING (invoice_id) JOIN shop_customers USING (customer_id)
        LEFT JOIN employees rep ON rep.employee_id = support_rep_id
        LEFT JOIN employees resident ON split_part(resident.address, ' ', 1) = own.billing_address
        LEFT JOIN invoices same_day ON same_day.invoice_date::DATE = own.invoice_date::DATE
        LEFT JOIN invoices same_time
            ON strftime(same_time.invoice_date, '%X') = strftime(own.invoice_date, '%X')
        GROUP BY ALL ORDER BY ALL"""
    weighted_sql = f"SELECT invoice_line_id, copies FROM ({load_sql_spec('multiplied_sales')}) ORDER BY ALL"
    assert run_sql(weighted_sql, odd_dir) == run_sql(fanout_sql, odd_dir)
