"""Test running jobs from the command line."""

from datetime import date, datetime

import pytest

from songmart.cli import main
from songmart.registry import JOBS
from songmart.streaming.totals import daily_billing
from tests.support.shops import rows_of, write_export, write_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in JOBS)


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    employees = [{"employee_id": 1, "birth_date": datetime(1990, 6, 1)}]
    data_dir = write_export(tmp_path / "export", employees=employees)
    output_dir = str(tmp_path / "saved")
    main(["dim_employees", data_dir, "--as-of", "2030-01-01", "--save", output_dir])
    assert rows_of(spark.read.parquet(output_dir)) == [(1, 40, None, None)]


def test_parses_range_and_list_options(spark, odd_dir, capsys):
    main(["genre_year_pivot", odd_dir, "--years", "2022-2023"])
    main(["additive_rollup", odd_dir, "--by", "nationality,week,album_id"])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|genre|revenue_2022|revenue_2023|" in output
    assert "|depth|nationality|week|album_id|sale_count|" in output


def test_loads_csv_with_custom_header_and_no_null_token(spark, tmp_path):
    (tmp_path / "genre.csv").write_text('Id,Label\n1,"Rock"\n2,NULL\n')
    output_dir = str(tmp_path / "saved")
    main(
        [
            "load_staging",
            str(tmp_path),
            "--any-header",
            "--null-token",
            "",
            "--save",
            output_dir,
        ]
    )
    assert rows_of(spark.read.parquet(output_dir)) == [
        ("genre", 1, "loaded", 2, 0, 2, None)
    ]
