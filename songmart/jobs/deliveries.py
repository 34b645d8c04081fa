"""Incrementally load individual dimensions from CSV deliveries.

Each job tracks its processed files in a dedicated table and skips them on later runs.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from songmart.functions.calendar import timestamp_from_parts
from songmart.jobs import dimension_loads
from songmart.operators.joins import lookup_join
from songmart.periods import AS_OF
from songmart.plans.dimensions import (
    ADDRESS_PARTS,
    DIMENSION_KEYS,
    TIME_PARTS,
    customer_columns,
)
from songmart.sources.backlog import LOADS, Load, backlog
from songmart.sources.csv_records import STANDARD_FORMAT, CsvFormat
from songmart.storage.scratch import resolve_output_folder
from songmart.storage.table import Table, open_table

CATALOG_KINDS = ("track", "album", "genre")
CATALOG_TABLES = ("dim_tracks", "dim_albums", "dim_genres", "dim_track_genre")

# Natural keys of the dimensions whose surrogate keys are generated at load time.
_NATURAL_KEYS = {
    "dim_addresses": ADDRESS_PARTS,
    "dim_date": ("date",),
    "dim_time": TIME_PARTS,
}


class DeliveryLoader:
    """Provides access to staged files and the target tables they are loaded into."""

    def __init__(
        self,
        spark: SparkSession,
        stage_dir: str,
        output_dir: str | None,
        csv_format: CsvFormat,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)
        self._stage_dir = stage_dir
        self._csv_format = csv_format

    def table(self, name: str, *key: str) -> Table:
        """Open table `name` in the output directory."""
        return open_table(self.spark, self.folder, name, key)

    def dimension(self, name: str) -> Table:
        """Open dimension `name`, keyed by its natural key."""
        return self.table(name, *_NATURAL_KEYS.get(name, [DIMENSION_KEYS[name]]))

    def backlog(self, job: str, *kinds: str, loads: int = LOADS) -> Iterator[Load]:
        """Return batches of files of the given `kinds` that `job` has not processed yet."""
        return backlog(
            self.table(f"{job}_files"), self._stage_dir, kinds, self._csv_format, loads
        )


def customers_scd0_deliveries(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load staged customer files into the dimension, keeping original values (SCD Type 0)."""
    loader = DeliveryLoader(spark, stage_dir, output_dir, csv_format)
    customers = loader.dimension("dim_customers")
    for batch in loader.backlog("customers", "customer"):
        dimension_loads.keep_first(
            customers, batch.records["customer"], customer_columns()
        )
    return customers.read()


def employees_scd1_deliveries(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load staged employee files into the dimension, keeping the latest values (SCD Type 1)."""
    loader = DeliveryLoader(spark, stage_dir, output_dir, csv_format)
    employees = loader.dimension("dim_employees")
    for batch in loader.backlog("employees", "employee"):
        dimension_loads.upsert_employees(employees, batch.records["employee"], as_of)
    return employees.read().drop("last_line_no")


def addresses_scd0_deliveries(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Append new addresses from staged employee files to the dimension, keeping keys stable."""
    loader = DeliveryLoader(spark, stage_dir, output_dir, csv_format)
    addresses = loader.dimension("dim_addresses")
    for batch in loader.backlog("addresses", "employee"):
        dimension_loads.append_new_addresses(addresses, batch.records["employee"])
    return addresses.read().select(
        "address_id", "street", *ADDRESS_PARTS[1:], "first_file_no"
    )


def calendar_scd0_deliveries(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Append new dates and times from staged invoice files to their dimensions."""
    loader = DeliveryLoader(spark, stage_dir, output_dir, csv_format)
    dates = loader.dimension("dim_date")
    times = loader.dimension("dim_time")
    for batch in loader.backlog("calendar", "invoice"):
        dimension_loads.append_new_dates_and_times(
            dates, times, batch.records["invoice"]
        )
    date_keys = dates.read().select(col("date").alias("purchase_date"), "date_id")
    invoice_time = timestamp_from_parts(
        "purchase_date", "hour", "minute", "second"
    ).alias("invoice_time")
    return lookup_join(times.read(), date_keys, "purchase_date").select(
        "time_id", invoice_time, "date_id", "first_file_no"
    )


def tracks_genres_scd0_deliveries(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load staged tracks and genres into their dimensions and bridge table; return all tracks.

    Original values are kept (SCD Type 0). `playlist_name` is the album title as of the track's
    first file, and `genre_id` is null until that genre has been delivered.
    """
    loader = DeliveryLoader(spark, stage_dir, output_dir, csv_format)
    tracks, albums, genres, bridge = map(loader.dimension, CATALOG_TABLES)
    for batch in loader.backlog("catalog", *CATALOG_KINDS):
        dimension_loads.apply_catalog(tracks, albums, genres, bridge, batch.records)
    track_genres = lookup_join(
        bridge.read(), genres.read().drop("first_file_no"), "genre_id"
    )
    columns = ("track_id", "track_name", "track_author", "album_id", "playlist_name")
    enriched_tracks = (
        tracks.read().drop("genre_id").join(track_genres, "track_id", "left")
    )
    return enriched_tracks.select(*columns, "genre_id", "genre_name", "first_file_no")
