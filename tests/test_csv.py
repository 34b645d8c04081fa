"""Test CSV ingestion. The records are synthetic, and many are deliberately malformed."""

import contextlib
import gzip
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from songmart.jobs import staging
from songmart.operators.frames import create_literal_df
from songmart.sources.csv_records import (
    CsvFormat,
    find_malformed_records,
    parse_valid_records,
)
from songmart.sources.schemas import FILE_KINDS, TABLES
from songmart.sources.stage import read_stage
from songmart.sql_specs import load_sql_spec
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch
from tests.support.odd_shop import make_edge_case_csv_lines
from tests.support.shops import stage_csv_file, rows_of, write_export
from tests.support.sql import assert_matches_sql


def make_csv_lines(spark, kind, *records):
    rows = [(kind, 1, line_no, text) for line_no, text in enumerate(records, 2)]
    return create_literal_df(spark, rows, TABLES["csv_lines"].schema.toDDL())


def parse_accepted_records(spark, kind, records):
    valid_df = parse_valid_records(
        make_csv_lines(spark, kind, *records), FILE_KINDS[kind]
    )
    return {records[row.line_no - 2]: row for row in valid_df.collect()}


def test_quoted_text_round_trips(spark):
    rng = random.Random(3)
    alphabet = '", \\\n\r\t\0\ufeff\uffff\U0001f3b5#0'
    names = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)]
    records = [
        '{},"{}"'.format(i, name.replace('"', '""')) for i, name in enumerate(names)
    ]
    parsed = parse_accepted_records(spark, "artist", records)
    assert [parsed[record].artist_name for record in records] == names


def test_default_null_representations(spark):
    expected = {
        "1,": None,
        "1,NULL": None,
        '1,"NULL"': None,
        '1,""': "",
        "1,null": "null",
    }
    parsed = parse_accepted_records(spark, "artist", list(expected))
    assert {record: row.artist_name for record, row in parsed.items()} == expected


@pytest.mark.parametrize(
    "token, expected",
    [
        (None, [(-1, "\\N"), (1, "NULL")]),
        ("\\N", [(None, "x"), (-1, None), (1, "NULL")]),
        ("-1", [(None, "\\N"), (1, "NULL")]),
    ],
)
def test_custom_null_tokens(spark, token, expected):
    lines = make_csv_lines(spark, "artist", "1,NULL", "NULL,x", "\\N,x", "-1,\\N")
    valid_df = parse_valid_records(lines, FILE_KINDS["artist"], CsvFormat(token))
    assert rows_of(valid_df.select("artist_id", "artist_name")) == expected


@pytest.mark.parametrize(
    "record, column, limit",
    [("{:025d},1,1,1,1", "invoice_line_id", 2**63), ("1,1,1,1,{}", "quantity", 2**31)],
)
def test_accepts_only_integers_within_type_range(spark, record, column, limit):
    offsets = [0, *(sign * 10**power for power in range(19) for sign in (1, -1))]
    numbers = [
        boundary + offset for boundary in (limit, 0, -limit) for offset in offsets
    ]
    parsed = parse_accepted_records(
        spark, "invoiceline", [record.format(number) for number in numbers]
    )
    assert {row[column] for row in parsed.values()} == {
        n for n in numbers if -limit <= n < limit
    }


def test_timestamps_require_valid_calendar_dates(spark):
    days = [f"{year:04d}-02-29" for year in range(2500)]
    days += [f"2023-{month:02d}-{day:02d}" for month in range(14) for day in range(33)]
    valid_dates = set()
    for day in days:
        with contextlib.suppress(ValueError):
            valid_dates.add(date.fromisoformat(day))
    parsed = parse_accepted_records(
        spark, "invoice", [f"1,1,{day} 02:30:00,,,,,,1" for day in days]
    )
    assert {row.invoice_date.date() for row in parsed.values()} == valid_dates


def test_decimals_and_timestamps_are_parsed_exactly(spark):
    (row,) = parse_accepted_records(
        spark, "invoice", ['1,2,"2021-03-14 02:30:00",,,,,0171,-12345678.9']
    ).values()
    assert row.invoice_date == datetime(2021, 3, 14, 2, 30)
    assert (row.billing_postal_code, row.total) == ("0171", Decimal("-12345678.90"))


def test_rejection_reason_is_first_failed_rule(spark):
    long_title = "\U0001f3b5" * 161
    expected = {
        f'x,"{long_title}': "quoting",
        f"x,{long_title}": "field_count",
        "": "field_count",
        f"x,{long_title},1": "type",
        f"1,{long_title},1": "length",
    }
    malformed = find_malformed_records(
        make_csv_lines(spark, "album", *expected, f"1,{long_title[1:]},1")
    )
    assert dict(malformed.select("line_text", "reason").collect()) == expected


def test_very_long_lines_are_fully_validated(spark):
    size = 300_000
    lines = [
        '1,"' + '""' * size,
        "," * size,
        "0" * size + "x,a",
        '1,"' + 'a""' * size + '"',
    ]
    malformed = find_malformed_records(
        make_csv_lines(spark, "artist", *lines, "0" * size + "7,a")
    )
    assert [row.reason for row in malformed.collect()] == [
        "quoting",
        "field_count",
        "type",
        "length",
    ]


def test_random_malformed_records_match_sql_spec(spark, tmp_path):
    stage_dir = write_export(
        tmp_path, csv_lines=make_edge_case_csv_lines(random.Random(1), 400)
    )
    with Scratch(spark) as scratch:
        malformed = find_malformed_records(
            read_stage(spark, stage_dir, scratch)
        ).toArrow()
    assert set(malformed["reason"].to_pylist()) == {
        "quoting",
        "field_count",
        "type",
        "length",
    }
    assert_matches_sql(malformed, load_sql_spec("load_with_quarantine"), stage_dir)


def test_line_numbering_handles_splits_part_files_and_compression(spark, tmp_path):
    def make_lines(first, last):
        return "".join(f"{number}\n" for number in range(first, last + 1))

    (tmp_path / "album.csv").write_text(make_lines(1, 5000))
    (tmp_path / "album-2.csv.gz").write_bytes(gzip.compress(make_lines(1, 30).encode()))
    (tmp_path / "track_7.csv").mkdir()
    (tmp_path / "track_7.csv" / "part-1").write_text(make_lines(11, 20))
    (tmp_path / "track_7.csv" / "part-0").write_text(make_lines(1, 10))
    for ignored_name in ("notes.csv", "old-album.csv", "album-3.csv.tmp"):
        (tmp_path / ignored_name).write_text(make_lines(1, 3))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    with Scratch(session) as scratch:
        files = read_stage(session, str(tmp_path), scratch).groupBy(
            "file_kind", "file_no"
        )
        counts = files.agg(count("*"), count_if(col("line_no") != col("line_text")))
        assert rows_of(counts) == [
            ("album", 1, 5000, 0),
            ("album", 2, 30, 0),
            ("track", 7, 20, 0),
        ]


def test_load_reads_only_files_of_requested_kind(spark, tmp_path):
    stage_dir = stage_csv_file(tmp_path, "invoice", 1, "7,,,,,,,,")
    (tmp_path / "invoiceline-1.csv.gz").write_text("not an archive")
    assert rows_of(
        staging.load_invoice_files(spark, stage_dir).select("invoice_id")
    ) == [(7,)]
    assert staging.load_customer_files(spark, stage_dir).isEmpty()


def test_empty_stage_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        staging.load_staging(spark, str(tmp_path))


def test_strict_load_is_atomic_per_file(spark, tmp_path):
    stage_dir = tmp_path / "stage"
    stage_csv_file(stage_dir, "genre", 1, "1,Rock", "1,Rock", "NULL,Jazz")
    stage_csv_file(stage_dir, "genre", 2, "2,Folk", "", "3,Soul", "x,Funk")
    stage_csv_file(stage_dir, "genre", 3, "4,Ska", header="id,name")
    stage_csv_file(stage_dir, "genre", 4)
    report = staging.load_staging(spark, str(stage_dir), str(tmp_path / "staging"))
    assert rows_of(report) == [
        ("genre", 1, "loaded", 3, 0, 3, None),
        ("genre", 2, "refused", 4, 2, 0, 3),
        ("genre", 3, "refused", 1, 0, 0, 1),
        ("genre", 4, "loaded", 0, 0, 0, None),
    ]
    staged = Release.latest(spark, str(tmp_path / "staging")).read("genres")
    assert rows_of(staged) == [
        (1, 2, 1, "Rock"),
        (1, 3, 1, "Rock"),
        (1, 4, None, "Jazz"),
    ]


@pytest.mark.parametrize("check_header", [True, False])
def test_rejects_empty_file_and_logs_unrecognized_names(
    spark, tmp_path, caplog, check_header
):
    for name in ("artist-2.csv", "Artist-3.csv", "artist-2025-01-02.csv", "notes.txt"):
        (tmp_path / name).touch()
    report = staging.load_staging(
        spark, str(tmp_path), csv_format=CsvFormat(None, check_header)
    )
    assert rows_of(report) == [("artist", 2, "refused", 0, 0, 0, 1)]
    assert "names: Artist-3.csv, artist-2025-01-02.csv\n" in caplog.text


def test_duplicate_file_number_raises(spark, tmp_path):
    stage_csv_file(tmp_path, "genre", 1, "1,Rock")
    (tmp_path / "genre.csv").write_text("genre_id,genre_name\n2,Jazz\n")
    with pytest.raises(ValueError, match="genre-1.csv and genre.csv"):
        staging.load_staging(spark, str(tmp_path))


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    quarantine = staging.load_with_quarantine(spark, odd_dir, str(tmp_path))
    stored = rows_of(quarantine.select("file_kind", "file_no", "line_no"))
    release = Release.latest(spark, str(tmp_path))
    for kind, table in FILE_KINDS.items():
        stored += rows_of(
            release.read(table.name).select(lit(kind), "file_no", "line_no")
        )
    lines = spark.read.parquet(f"{odd_dir}/csv_lines.parquet").drop("line_text")
    assert sorted(stored) == rows_of(
        lines.filter("line_no != 1 AND file_kind != 'unknown'")
    )
