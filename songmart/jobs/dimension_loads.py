"""Load delivered CSV records into dimension tables according to each dimension's SCD type.

Each function takes the valid records from one or more consecutive files. Loads are idempotent and
independent of how files are batched, so an interrupted run can be recovered by reprocessing its
files. Rows carry a few lineage columns to support this.
"""

from collections.abc import Sequence
from datetime import date
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from songmart.functions.calendar import day_of
from songmart.functions.text import extract_street
from songmart.operators.changes import affected, newer, unseen
from songmart.operators.frames import union_by_name
from songmart.operators.joins import null_safe_join, lookup_join
from songmart.operators.numbering import add_row_numbers
from songmart.operators.ranking import first_per_group
from songmart.periods import AS_OF
from songmart.plans import dimensions
from songmart.session import run_concurrently
from songmart.sources.csv_records import LINE_KEY
from songmart.storage.scratch import Scratch
from songmart.storage.table import Table

_LAST_POSITION_COLUMNS = ("last_file_no", "last_line_no")


def keep_first(
    table: Table, records: DataFrame, columns: Sequence[str | Column]
) -> None:
    """Insert the given `columns` from the first record for each new key."""
    table.append(_get_new_rows(table, records, columns))


def upsert_latest(
    table: Table, records: DataFrame, columns: Sequence[str | Column]
) -> None:
    """Upsert the given `columns` from the latest record for each key.

    Rows store their source file and line numbers, so replaying an old file cannot overwrite
    newer data.
    """
    latest = _get_latest_rows(records, table.key, columns)
    table.upsert(
        newer(latest, table.read(like=latest), table.key, _LAST_POSITION_COLUMNS)
    )


def upsert_employees(employees: Table, records: DataFrame, as_of: date = AS_OF) -> None:
    """Upsert the latest record for each employee (SCD Type 1)."""
    upsert_latest(employees, records, dimensions.employee_columns(as_of))


def append_new_addresses(addresses: Table, employee_records: DataFrame) -> None:
    """Append new employee addresses with the next available surrogate keys.

    When an employee moves, the old address is retained.
    """
    incoming = _get_first_file_per_key(
        addresses, employee_records.dropna(subset=["employee_id", "address"])
    )
    if addresses.exists():
        incoming = null_safe_join(
            incoming, addresses.read(), addresses.key, "left_anti"
        )
    _append_with_surrogate_keys(
        addresses, incoming, "address_id", [extract_street("address").alias("street")]
    )


def append_new_dates_and_times(dates: Table, times: Table, records: DataFrame) -> None:
    """Append new dates and times with the next available surrogate keys.

    Keys are assigned in file order, then chronologically, and never change. An earlier date first
    seen in a late-arriving invoice therefore gets a higher key.
    """

    def load_dimension(
        table: Table, key: list[Column], id_column: str, attributes: list[Column]
    ) -> None:
        incoming = _get_first_file_per_key(
            table, records.dropna(subset="invoice_date").select(*key, "file_no")
        )
        new_rows = (
            unseen(incoming, table.read(), table.key) if table.exists() else incoming
        )
        _append_with_surrogate_keys(table, new_rows, id_column, attributes)

    load_args = [
        (
            dates,
            [day_of("invoice_date").alias("date")],
            "date_id",
            dimensions.date_columns("date"),
        ),
        (times, dimensions.time_columns("invoice_date"), "time_id", []),
    ]
    run_concurrently(
        records.sparkSession, lambda args: load_dimension(*args), load_args
    )


def apply_catalog(
    tracks: Table,
    albums: Table,
    genres: Table,
    bridge: Table,
    records: dict[str, DataFrame],
) -> None:
    """Load track, album and genre `records` into their dimensions and the bridge table.

    Albums are overwritten (SCD Type 1). Tracks and genres keep their original values (SCD Type 0),
    and each track keeps the album title in effect when it first arrived. A track is added to the
    bridge table once its genre arrives, however late.
    """
    # Load tracks first: they need the album table's state from before this batch.
    _append_new_tracks(tracks, records["track"], albums, records["album"])
    loads = [
        lambda: upsert_latest(albums, records["album"], _album_columns()),
        lambda: keep_first(genres, records["genre"], ["genre_id", "genre_name"]),
    ]
    run_concurrently(tracks.spark, call, loads)
    track_genres = tracks.read().select("track_id", "genre_id")
    matched = lookup_join(
        track_genres, genres.read().select("genre_id"), "genre_id"
    ).select(*track_genres.columns)
    bridge.append(matched.join(bridge.read(like=matched), "track_id", "left_anti"))


def _append_new_tracks(
    tracks: Table, records: DataFrame, albums: Table, album_records: DataFrame
) -> None:
    columns = [
        "track_id",
        "track_name",
        col("composer").alias("track_author"),
        "album_id",
    ]
    new_tracks = _get_new_rows(tracks, records, [*columns, "genre_id"])
    as_of_keys = new_tracks.select("album_id", "first_file_no").distinct()
    album_updates = _get_latest_rows(
        album_records, ["album_id", "file_no"], _album_columns()
    )
    versions = union_by_name(
        [
            affected(albums.read(like=album_updates), as_of_keys, albums.key),
            album_updates,
        ]
    )
    eligible_versions = as_of_keys.join(versions, "album_id").filter(
        "last_file_no <= first_file_no"
    )
    titles = first_per_group(
        eligible_versions, as_of_keys.columns, [desc("last_file_no")]
    ).select(*as_of_keys.columns, col("album_title").alias("playlist_name"))
    enriched_tracks = lookup_join(new_tracks, titles, as_of_keys.columns, "left")
    tracks.append(enriched_tracks.select(*new_tracks.columns, "playlist_name"))


def _album_columns() -> list[str | Column]:
    return ["album_id", col("title").alias("album_title"), "artist_id"]


def _get_new_rows(
    table: Table, records: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    earliest = first_per_group(records.dropna(subset=table.key), table.key, LINE_KEY)
    incoming = earliest.select(*columns, col("file_no").alias("first_file_no"))
    return unseen(incoming, table.read(), table.key) if table.exists() else incoming


def _get_latest_rows(
    records: DataFrame, key: Sequence[str], columns: Sequence[str | Column]
) -> DataFrame:
    latest = first_per_group(
        records.dropna(subset=key), key, [desc(name) for name in LINE_KEY]
    )
    return latest.select(*columns, *LINE_KEY).withColumnsRenamed(
        dict(zip(LINE_KEY, _LAST_POSITION_COLUMNS))
    )


def _get_first_file_per_key(table: Table, records: DataFrame) -> DataFrame:
    return records.groupBy(*table.key).agg(F.min("file_no").alias("first_file_no"))


def _append_with_surrogate_keys(
    table: Table, new_rows: DataFrame, id_column: str, attributes: list[Column]
) -> None:
    """Append `new_rows` with their `attributes` and sequential surrogate keys.

    Keys are assigned in order of first file number, then natural key.
    """
    with Scratch(table.spark) as scratch:
        order_by = ["first_file_no", *map(asc_nulls_last, table.key)]
        numbered = add_row_numbers(
            new_rows, order_by, id_column, scratch, table.next_number(id_column)
        )
        table.append(
            numbered.select(id_column, *table.key, *attributes, "first_file_no")
        )
