"""Update the star schema incrementally from successive CSV deliveries.

Each load writes to the working tables in the mart's `tables` directory, then publishes a release
that references their current directories, so readers only see complete loads. Every step checks
what is already stored, so an interrupted load is recovered by reapplying the same files.
"""

from datetime import date
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import StructType

from songmart.functions.calendar import timestamp_from_parts
from songmart.jobs import dimension_loads
from songmart.jobs.deliveries import CATALOG_KINDS, CATALOG_TABLES, DeliveryLoader
from songmart.jobs.dimension_loads import keep_first
from songmart.jobs.mart import open_mart, publish_to_catalog, publish_views
from songmart.operators.changes import affected, in_spans_of, unseen_ids
from songmart.operators.frames import union_by_name
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import compute_range_boundaries
from songmart.operators.ranking import first_per_group
from songmart.periods import AS_OF
from songmart.plans.dimensions import DIMENSION_KEYS, customer_columns
from songmart.plans.fact import SALE_COLUMNS, assign_sales_ids, with_calendar_keys
from songmart.plans.sales import SALE_KEY
from songmart.session import run_concurrently
from songmart.sources.backlog import LOADS, Load
from songmart.sources.csv_records import LINE_KEY, STANDARD_FORMAT, CsvFormat
from songmart.sources.stored_mart import MART_COLUMNS
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch, resolve_output_folder
from songmart.storage.table import Table

# The incremental fact table also records each sale's invoice line and the delivery that completed it.
_LINEAGE_COLUMNS = ("invoice_line_id", "delivery_no")

_FILE_KINDS = (
    *CATALOG_KINDS,
    "artist",
    "customer",
    "employee",
    "invoice",
    "invoiceline",
)
_UPSERT_DIMENSIONS = ("dim_albums", "dim_employees")


class IncrementalMart:
    """Manages a mart's working tables, including the state carried between deliveries."""

    def __init__(self, loader: DeliveryLoader, mart_dir: str, as_of: date):
        self.spark = loader.spark
        self._mart_dir = mart_dir
        self._as_of = as_of
        self._tables = {name: loader.dimension(name) for name in DIMENSION_KEYS}
        self._fact = self._tables["fact_sales"] = loader.table("fact_sales", "sales_id")
        self._invoices = loader.table("invoices", "invoice_id")
        self._staff = loader.table("known_employees", "employee_id")
        self._waiting = loader.table("waiting_lines")
        if any(Release.published(self.spark, mart_dir)) and not self._fact.exists():
            raise ValueError(
                f"{mart_dir} holds a rebuilt mart, whose sales a load would replace"
            )

    def apply(self, load: Load) -> Release:
        """Apply a load to the working tables and publish a new release."""
        tables, records = self._tables, load.records
        artist_cols = MART_COLUMNS["dim_artist"]
        customer_cols = [*customer_columns(), "support_rep_id"]
        steps = [
            partial(self._apply_invoices, load),
            partial(
                dimension_loads.apply_catalog, *map(tables.get, CATALOG_TABLES), records
            ),
            partial(keep_first, tables["dim_artist"], records["artist"], artist_cols),
            partial(
                keep_first, tables["dim_customers"], records["customer"], customer_cols
            ),
            partial(self._apply_employees, records["employee"]),
        ]
        run_concurrently(self.spark, call, steps)
        with Scratch(self.spark) as scratch:
            self._apply_lines(load, scratch)
        return self._publish()

    def _apply_employees(self, records: DataFrame) -> None:
        keep_first(self._staff, records, ["employee_id"])
        dimension_loads.upsert_employees(
            self._tables["dim_employees"], records, self._as_of
        )
        dimension_loads.append_new_addresses(self._tables["dim_addresses"], records)

    def _apply_invoices(self, load: Load) -> None:
        columns = ["invoice_id", "customer_id", "invoice_date", "billing_address"]
        keep_first(self._invoices, load.records["invoice"], columns)
        invoices = self._invoices.read().withColumnRenamed("first_file_no", "file_no")
        dates = self._tables["dim_date"]
        times = self._tables["dim_time"]
        new_invoices = invoices.filter(col("file_no") >= load.first)
        dimension_loads.append_new_dates_and_times(dates, times, new_invoices)

    def _apply_lines(self, load: Load, scratch: Scratch) -> None:
        """Append each invoice line to the fact table or keep it pending; never load it twice."""
        incoming = load.records["invoiceline"].dropna(subset="invoice_line_id")
        candidates = union_by_name([self._waiting.read(like=incoming), incoming])
        if self._fact.exists():
            # A pending line is only in the fact table if this load was interrupted after the append.
            is_current_load = col("delivery_no") >= load.first
            existing_sales = self._fact.read().filter(
                in_spans_of(incoming, "invoice_line_id") | is_current_load
            )
            candidates = unseen_ids(candidates, existing_sales, "invoice_line_id")
        lines = scratch.keep(first_per_group(candidates, ["invoice_line_id"], LINE_KEY))

        # On a retry, the dimensions may be ahead of this load. Defer sales from later deliveries.
        sales = scratch.keep(
            self._sales_of(lines).filter(col("delivery_no") <= load.newest)
        )
        sort_keys = ("delivery_no", *SALE_KEY)
        first_id = self._fact.next_number("sales_id")
        numbered_sales = assign_sales_ids(
            sales, sort_keys, compute_range_boundaries(sales, sort_keys), first_id
        )
        self._fact.append(
            numbered_sales.select(*MART_COLUMNS["fact_sales"], *_LINEAGE_COLUMNS)
        )
        self._waiting.replace(unseen_ids(lines, sales, "invoice_line_id"))

    def _sales_of(self, lines: DataFrame) -> DataFrame:
        """Build sales from the `lines` whose track, invoice and customer have all arrived.

        Foreign keys are resolved as of the delivery that completed each sale.
        """

        def read_with_first_seen(
            table: Table, alias: str, *columns: str | Column
        ) -> DataFrame:
            return table.read().select(*columns, col("first_file_no").alias(alias))

        def key_as_of_delivery(key: str, first_seen_col: str) -> Column:
            return when(col(first_seen_col) <= col("delivery_no"), col(key))

        tables = self._tables
        support_rep_id = col("support_rep_id").alias("employee_id")
        customers = read_with_first_seen(
            tables["dim_customers"], "customer_since", "customer_id", support_rep_id
        )
        tracks = read_with_first_seen(tables["dim_tracks"], "track_since", "track_id")
        employees = read_with_first_seen(self._staff, "employee_since", "employee_id")
        by_street = (
            tables["dim_addresses"]
            .read()
            .groupBy(col("street").alias("billing_address"))
        )
        address_lookup = by_street.agg(
            F.min("address_id").alias("address_id"),
            F.min("first_file_no").alias("address_since"),
        )

        invoices_in_range = self._invoices.read().filter(
            in_spans_of(lines, "invoice_id")
        )
        invoices = affected(
            invoices_in_range, lines.select("invoice_id").distinct(), ["invoice_id"]
        )
        invoices = lookup_join(
            lookup_join(invoices, customers, "customer_id"),
            employees,
            "employee_id",
            "left",
        )
        invoices = lookup_join(invoices, address_lookup, "billing_address", "left")
        dates = tables["dim_date"].read()
        times = tables["dim_time"].read()
        invoices = with_calendar_keys(invoices, dates, times)
        sales = lookup_join(
            lookup_join(lines, tracks, "track_id"), invoices, "invoice_id"
        )
        delivery_no = greatest(
            "file_no", "first_file_no", "track_since", "customer_since"
        )
        return (
            sales.withColumn("delivery_no", delivery_no)
            .withColumn(
                "employee_id", key_as_of_delivery("employee_id", "employee_since")
            )
            .withColumn("address_id", key_as_of_delivery("address_id", "address_since"))
            .select(*SALE_COLUMNS, "delivery_no")
        )

    def _publish(self) -> Release:
        def snapshot_table(name: str) -> tuple[list[str], StructType]:
            table = self._tables[name]
            if name in _UPSERT_DIMENSIONS:
                # Compact upserts first, because release directories are read as plain Parquet.
                table.compact()
            published_cols = [
                *MART_COLUMNS[name],
                *(_LINEAGE_COLUMNS if table is self._fact else ()),
            ]
            return table.current_folders(), table.read().select(*published_cols).schema

        snapshots = run_concurrently(self.spark, snapshot_table, self._tables)
        release = Release.begin(self.spark, self._mart_dir)
        release.share(dict(zip(self._tables, snapshots)))
        release.publish()
        return release


def etl_incremental_run(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    csv_format: CsvFormat = STANDARD_FORMAT,
    loads: int = LOADS,
    database: str | None = None,
) -> DataFrame:
    """Apply new staged files to the mart and its views, batched into `loads`; return all sales.

    Delivery n consists of all files numbered n, and only their valid records are used. An invoice
    line becomes a sale in the first delivery by which its track, its invoice and that invoice's
    customer have also arrived. Albums and employees are upserted. All other rows, and all keys,
    are immutable.
    """
    mart_dir = resolve_output_folder(spark, output_dir)
    loader = DeliveryLoader(spark, stage_dir, f"{mart_dir}/tables", csv_format)
    incremental_mart = IncrementalMart(loader, mart_dir, as_of)
    for load in loader.backlog("mart", *_FILE_KINDS, loads=loads):
        publish_views(incremental_mart.apply(load))
        if database is not None:
            publish_to_catalog(spark, mart_dir, database)
    mart = open_mart(spark, mart_dir)
    publish_views(mart)
    return _sales_with_time_and_street(mart)


def _sales_with_time_and_street(mart: Release) -> DataFrame:
    sales = mart.read("fact_sales")
    for name in ("dim_date", "dim_time", "dim_addresses"):
        sales = lookup_join(sales, mart.read(name), DIMENSION_KEYS[name], "left")
    sold_at = timestamp_from_parts("date", "hour", "minute", "second").alias("sold_at")
    return sales.select(
        "sales_id",
        *_LINEAGE_COLUMNS,
        "customer_id",
        "track_id",
        "total",
        sold_at,
        "employee_id",
        "street",
    )
