"""Tests for updating a published mart: incremental loads, catalog updates, validated runs, repairs."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from songmart.jobs import etl, mart, repair
from songmart.jobs.catalog_release import mart_catalog_update
from songmart.jobs.incremental import etl_incremental_run
from songmart.jobs.maintenance import superseded_folders
from songmart.plans.dimensions import DIMENSION_KEYS
from songmart.plans.views import VIEWS
from songmart.quality.audit import mart_key_audit
from songmart.quality.releases import release_changes
from songmart.sources.stored_mart import MART_COLUMNS, read_dump
from songmart.sql_specs import load_sql_spec
from tests.support.shops import stage_csv_file, get_file_mtimes, rows_of
from tests.support.sql import assert_matches_sql
from tests.support.stops import stopping_at

NOON = datetime(2021, 5, 2, 12)
EARLIER = datetime(2020, 1, 1)


def stage_one_sale(stage: Path) -> str:
    stage_csv_file(stage, "genre", 1, "1,Rock")
    stage_csv_file(stage, "track", 1, "1,Song,1,1,1,,1,1,0.99")
    stage_csv_file(stage, "customer", 1, "1" + "," * 12 + "5")
    stage_csv_file(stage, "invoice", 1, f"1,1,{NOON},7,,,,,9")
    return stage_csv_file(
        stage, "invoiceline", 1, "9,1,1,1.00,1", "3,2,1,2.00,1", "2,1,2,4.00,1"
    )


def test_pending_lines_are_loaded_when_referenced_rows_arrive(spark, tmp_path):
    stage = tmp_path / "stage"
    mart_dir = str(tmp_path / "mart")
    reader_session = spark.newSession()

    def run_incremental(loads: int):
        return etl_incremental_run(
            spark, str(stage), mart_dir, loads=loads, database="growing"
        )

    def get_customer_spending():
        return rows_of(reader_session.table("growing.customer_engagement_stats"))

    stage_one_sale(stage)
    first_sale = (1, 9, 1, 1, 1, Decimal(1), NOON, None, None)
    assert rows_of(run_incremental(loads=1)) == [first_sale]

    stage_csv_file(
        stage, "invoice", 2, f"2,1,{EARLIER},7,,,,,9", "1,1,2019-01-01 00:00:00,,,,,,9"
    )
    stage_csv_file(stage, "invoiceline", 2, "9,1,1,50.00,1", "2,1,1,50.00,1")
    stage_csv_file(stage, "employee", 3, "5,,,,,,,7 Elm Row,,,,,,,")
    stage_csv_file(stage, "track", 3, "2,Late,1,1,1,,1,1,0.99")
    with stopping_at("fact_sales"):
        run_incremental(loads=1)
    with stopping_at("waiting_lines"):
        run_incremental(loads=2)
    assert get_customer_spending() == [(1, None, 1, Decimal(1))]
    assert mart.open_mart(spark, mart_dir).read("dim_tracks").count() == 1

    expected = [
        first_sale,
        (2, 3, 2, 1, 1, Decimal(2), EARLIER, None, None),
        (3, 2, 3, 1, 2, Decimal(4), NOON, 5, "7"),
    ]
    assert rows_of(
        run_incremental(loads=1)
    ) == expected and get_customer_spending() == [(1, None, 3, Decimal(7))]
    assert reader_session.table("growing.dim_date").count() == 2
    for name in DIMENSION_KEYS:
        assert (
            tuple(reader_session.table(f"growing.{name}").columns) == MART_COLUMNS[name]
        )
    mtimes_before = get_file_mtimes(Path(mart_dir))
    assert (
        rows_of(run_incremental(loads=1)) == expected
        and get_file_mtimes(Path(mart_dir)) == mtimes_before
    )


def test_catalog_update_is_atomic_and_reuses_fact_files(spark, odd_dir, tmp_path):
    initial_release = mart.build_from_export(spark, odd_dir, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path)
    with stopping_at("dim_artist"):
        mart_catalog_update(spark, odd_dir, str(tmp_path))
    assert mart.open_mart(spark, str(tmp_path)).path == initial_release.path

    for _ in range(2):
        albums_df = mart_catalog_update(spark.newSession(), odd_dir, str(tmp_path))
        assert_matches_sql(
            albums_df.toArrow(), load_sql_spec("mart_catalog_update"), odd_dir
        )
    assert mart.open_mart(spark, str(tmp_path)).folders(
        "fact_sales"
    ) == initial_release.folders("fact_sales")
    assert get_file_mtimes(Path(initial_release.path)) == initial_mtimes
    assert rows_of(superseded_folders(spark, str(tmp_path))) == [
        (f"{tmp_path}/000002.release",)
    ]


def test_persistent_views_reflect_only_successful_runs(spark, tmp_path):
    stage = tmp_path / "stage"
    mart_dir = str(tmp_path / "mart")
    reader_session = spark.newSession()

    def run_full_etl(**kwargs):
        return etl.run_etl(spark, str(stage), mart_dir, database="nightly", **kwargs)

    def get_revenue():
        return (
            reader_session.table("nightly.genre_yearly_revenue_stats")
            .first()
            .total_revenue
        )

    stage_one_sale(stage)
    valid_release = run_full_etl(require_sound=True)
    assert not set(valid_release.names()) & set(VIEWS)

    stage_csv_file(stage, "invoiceline", 2, "4,1,1,8.00,1")
    with stopping_at("fact_sales"):
        run_full_etl()
    stage_csv_file(stage, "invoiceline", 3, "5,1,1,free,1")
    (stage / "artist.csv").touch()
    with pytest.raises(
        etl.RejectedFilesError, match="2 files were refused"
    ) as exc_info:
        run_full_etl(require_sound=True)
    assert (
        mart.open_mart(spark, mart_dir).path == valid_release.path
        and get_revenue() == 1
    )

    expected_rejections = [("artist", 1, 1), ("invoiceline", 3, 2)]
    for release in (exc_info.value.attempt, run_full_etl()):
        rejected_df = release.read(etl.REJECTED_FILES).select(
            "file_kind", "file_no", "first_bad_line"
        )
        assert rows_of(rejected_df) == expected_rejections
    assert get_revenue() == 9

    # The new line sorts first, so the rebuild reassigns sales_id 1 to it.
    changes_df = release_changes(spark, mart_dir).filter(
        "added + removed + changed > 0"
    )
    assert rows_of(changes_df) == [("fact_sales", 1, 0, 1)]
    with pytest.raises(ValueError, match="holds a rebuilt mart"):
        etl_incremental_run(spark, str(stage), mart_dir)


def test_repair_accounts_for_every_row_and_is_idempotent(spark, odd_dir, tmp_path):
    corrupt_tables = read_dump(spark, odd_dir)
    source_mtimes = get_file_mtimes(Path(odd_dir))
    repaired_release = repair.repair_tables(spark, corrupt_tables, str(tmp_path))
    for name, key in DIMENSION_KEYS.items():
        valid_df = repaired_release.read(name)
        quarantined_df = repaired_release.read(f"set_aside_{name}")
        assert rows_of(valid_df.select(key)) == rows_of(
            corrupt_tables[name].select(key).distinct()
        )
        assert rows_of(valid_df.union(quarantined_df)) == rows_of(
            corrupt_tables[name].distinct()
        )
    audit_df = mart_key_audit(spark, str(tmp_path))
    assert audit_df.filter("repeated_keys + orphaned_sales > 0").isEmpty()
    assert get_file_mtimes(Path(odd_dir)) == source_mtimes

    valid_tables = {name: repaired_release.read(name) for name in corrupt_tables}
    rerun_release = repair.repair_tables(spark, valid_tables, str(tmp_path))
    for name in rerun_release.names():
        assert rows_of(rerun_release.read(name)) == (
            rows_of(valid_tables[name]) if name in valid_tables else []
        )
