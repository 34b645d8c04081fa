"""Incremental loads produce the same rows regardless of batching, interruptions or reruns."""

import gzip
from datetime import date, datetime

import pytest

from songmart.functions.calendar import is_before
from songmart.jobs import catalog_merges, dashboard, deliveries, dimensions, fact_loads
from songmart.plans.dimensions import build_dimension
from songmart.sources.shop import Shop
from songmart.sql_specs import load_sql_spec
from songmart.storage.table import Table
from tests.support.shops import stage_csv_file, get_file_mtimes, rows_of, write_export
from tests.support.sql import assert_matches_sql
from tests.support.stops import stopping_at


@pytest.mark.parametrize(
    "merge, table, key, is_change",
    [
        (
            catalog_merges.albums_scd1_merge,
            "dim_albums",
            "album_id",
            "outcome != 'unchanged'",
        ),
        (catalog_merges.artists_scd0_merge, "dim_artist", "artist_id", "is_new"),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, odd_dir, tmp_path, merge, table, key, is_change
):
    target_table = Table(spark, str(tmp_path / table), [key])
    initial_rows = rows_of(
        target_table.replace(build_dimension(table, Shop.open(spark, odd_dir)))
    )
    with stopping_at(table):
        merge(spark, odd_dir, str(tmp_path))
    assert rows_of(target_table.read()) == initial_rows

    result_df = merge(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df.toArrow(), load_sql_spec(merge.__name__), odd_dir)
    merged_rows = rows_of(target_table.read())
    assert merge(spark, odd_dir, str(tmp_path)).filter(is_change).isEmpty()
    assert rows_of(target_table.read()) == merged_rows != initial_rows


def test_customer_scd0_retains_original_values(spark, tmp_path):
    stage = tmp_path / "stage"
    output_dir = str(tmp_path / "output")
    stage_csv_file(stage, "customer", 1, "1,,,,,,,NULL,,,,,", "1,,,,,,,Peru,,,,,")
    deliveries.customers_scd0_deliveries(spark, str(stage), output_dir)
    stage_csv_file(
        stage,
        "customer",
        2,
        "1,,,,,,,Chad,,,,,",
        "2,,,,,,,Laos,,,,,",
        ",,,,,,,Fiji,,,,,",
    )
    customers_df = deliveries.customers_scd0_deliveries(spark, str(stage), output_dir)
    assert rows_of(customers_df) == [
        (1, None, None, None, 1),
        (2, None, None, "Laos", 2),
    ]


def test_stale_employee_file_does_not_overwrite_newer_data(spark, tmp_path):
    old_dir = stage_csv_file(
        tmp_path / "old", "employee", 1, "1,,,,,,,,,,Peru,,,,", "2,,,,,,,,,,Chad,,,,"
    )
    new_dir = stage_csv_file(
        tmp_path / "new", "employee", 2, "1,,,,,1971-12-31 00:00:00,,,,,NULL,,,,"
    )
    for stage_dir in (old_dir, new_dir, old_dir):
        employees_df = deliveries.employees_scd1_deliveries(
            spark, stage_dir, str(tmp_path / "output")
        )
    assert rows_of(employees_df) == [(1, 55, None, None, 2), (2, None, "Chad", None, 1)]


def test_processed_files_are_not_reread(spark, tmp_path):
    stage = tmp_path / "stage"
    output_dir = str(tmp_path / "output")
    stage_csv_file(stage, "customer", 2, "2" + "," * 12)
    (stage / "customer-1.csv.gz").write_bytes(gzip.compress(b"header\n1" + b"," * 12))
    deliveries.customers_scd0_deliveries(spark, str(stage), output_dir)
    # Corrupt the gzip file so that any attempt to reread it fails.
    (stage / "customer-1.csv.gz").write_text("no longer an archive")
    stage_csv_file(stage, "customer", 3, "3" + "," * 12)
    assert (
        deliveries.customers_scd0_deliveries(spark, str(stage), output_dir).count() == 3
    )


def test_address_surrogate_key_is_stable_when_employee_moves(spark, tmp_path):
    stage = tmp_path / "stage"
    output_dir = str(tmp_path / "output")
    stage_csv_file(stage, "employee", 1, "1,,,,,,,9 Oak Way,,,,,,,")
    deliveries.addresses_scd0_deliveries(spark, str(stage), output_dir)
    stage_csv_file(
        stage, "employee", 2, "1,,,,,,, Mill End,Oslo,,,,,,", "2,,,,,,,9 Oak Way,,,,,,,"
    )
    with stopping_at("addresses_files"):
        deliveries.addresses_scd0_deliveries(spark, str(stage), output_dir)
    addresses_df = deliveries.addresses_scd0_deliveries(spark, str(stage), output_dir)
    assert rows_of(addresses_df) == [
        (1, "9", None, None, None, 1),
        (2, "", None, "Oslo", None, 2),
    ]


def test_track_retains_original_title_and_backfills_late_arriving_genre(
    spark, tmp_path
):
    stage = tmp_path / "stage"
    output_dir = str(tmp_path / "output")
    stage_csv_file(stage, "album", 1, "1,Draft,1", "1,First,1")
    stage_csv_file(stage, "track", 1, "1,Song,1,,7,,,,", "2,Early,2,,8,,,,")
    deliveries.tracks_genres_scd0_deliveries(spark, str(stage), output_dir)
    stage_csv_file(stage, "track", 2, "1,Renamed,2,,8,,,,", "3,Next,1,,,Ada,,,")
    stage_csv_file(stage, "album", 3, "1,Second,1", "2,Late,1")
    stage_csv_file(stage, "genre", 4, "7,Rock", "7,Pop", "9,Unused")
    with stopping_at("dim_track_genre"):
        deliveries.tracks_genres_scd0_deliveries(spark, str(stage), output_dir)
    assert rows_of(
        deliveries.tracks_genres_scd0_deliveries(spark, str(stage), output_dir)
    ) == [
        (1, "Song", None, 1, "First", 7, "Rock", 1),
        (2, "Early", None, 2, None, None, None, 1),
        (3, "Next", "Ada", 1, "First", None, None, 2),
    ]
    assert Table(spark, f"{output_dir}/dim_genres").read().count() == 2


def test_calendar_surrogate_keys_are_stable_and_contiguous(spark, tmp_path):
    stage = tmp_path / "stage"
    output_dir = str(tmp_path / "output")
    noon = datetime(2021, 5, 2, 12)
    morning = datetime(2021, 5, 2, 8)
    earlier = datetime(2020, 1, 1)
    stage_csv_file(stage, "invoice", 1, f"1,1,{noon},,,,,,1")
    deliveries.calendar_scd0_deliveries(spark, str(stage), output_dir)
    stage_csv_file(
        stage,
        "invoice",
        2,
        *(f"2,1,{ts},,,,,,1" for ts in (noon, morning, earlier, "")),
    )
    with stopping_at("dim_time"):
        deliveries.calendar_scd0_deliveries(spark, str(stage), output_dir)
    dim_time_df = deliveries.calendar_scd0_deliveries(spark, str(stage), output_dir)
    assert rows_of(dim_time_df) == [
        (1, noon, 1, 1),
        (2, earlier, 2, 2),
        (3, morning, 1, 2),
    ]


def test_incremental_load_extends_calendar_built_from_export(spark, tmp_path):
    existing_ts = datetime(2021, 3, 14, 2, 30, 5)
    new_ts = datetime(2021, 3, 14, 1)
    data_dir = write_export(
        tmp_path, invoices=[{"invoice_id": 1, "invoice_date": existing_ts}]
    )
    stage_dir = stage_csv_file(
        tmp_path / "stage",
        "invoice",
        4,
        f"1,1,{existing_ts},,,,,,",
        f"2,1,{new_ts},,,,,,",
    )
    output_dir = str(tmp_path / "output")
    dimensions.dim_date(spark, data_dir, output_dir)
    dimensions.dim_time(spark, data_dir, output_dir)
    dim_time_df = deliveries.calendar_scd0_deliveries(spark, stage_dir, output_dir)
    assert rows_of(dim_time_df) == [(1, existing_ts, 1, None), (2, new_ts, 1, 4)]


def test_appended_sales_continue_id_sequence(spark, odd_dir, tmp_path):
    shop = Shop.open(spark, odd_dir)
    fact_dir = str(tmp_path / "fact")
    historical_shop = shop.with_invoices_where(
        is_before("invoice_date", date(2023, 1, 1))
    )
    fact_loads.append_new_sales(historical_shop, fact_dir, load_no=1)
    with stopping_at("fact"):
        fact_loads.append_new_sales(shop, fact_dir, load_no=2)
    fact_loads.append_new_sales(shop, fact_dir, load_no=2)
    fact_df = fact_loads.append_new_sales(shop, fact_dir, load_no=3)
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY load_no, invoice_id, invoice_line_id) AS sales_id,
            invoice_line_id, load_no, customer_id, track_id, amount AS total
        FROM (SELECT *, if(year < 2023, 1, 2) AS load_no FROM ({load_sql_spec("sales")}))"""
    assert_matches_sql(fact_df.toArrow(), expected_sql, odd_dir)


def test_reloading_year_leaves_other_partitions_unchanged(spark, odd_dir, tmp_path):
    shop = Shop.open(spark, odd_dir)
    historical_shop = shop.with_invoices_where(
        is_before("invoice_date", date(2023, 7, 1))
    )
    fact_loads.load_years(historical_shop, str(tmp_path), load_no=1)
    other_year_mtimes = get_file_mtimes(tmp_path / "rows" / "year=2022")
    for _ in range(2):
        fact_df = fact_loads.load_years(
            shop, str(tmp_path), load_no=2, years=range(2023, 2024)
        )
    assert get_file_mtimes(tmp_path / "rows" / "year=2022") == other_year_mtimes != {}
    assert rows_of(spark.read.parquet(str(tmp_path))) == rows_of(fact_df)
    expected_sql = f"""
        SELECT year, month(invoice_date) AS month, if(year = 2023, 2, 1) AS load_no,
            count(*) AS sale_count, sum(quantity) AS units, sum(amount) AS revenue
        FROM ({load_sql_spec("sales")}) WHERE year <= 2023 GROUP BY ALL"""
    assert_matches_sql(
        fact_loads.monthly_load_totals(fact_df).toArrow(), expected_sql, odd_dir
    )


def test_interrupted_refresh_leaves_dashboard_unchanged(
    spark, odd_dir, sample_dir, tmp_path
):
    initial_df = dashboard.dashboard_refresh(spark, odd_dir, str(tmp_path))
    with stopping_at("dashboard"):
        dashboard.dashboard_refresh(spark, sample_dir, str(tmp_path))
    stored_df = Table(spark, str(tmp_path / "dashboard")).read()
    assert rows_of(stored_df.select(*initial_df.columns)) == rows_of(initial_df)
