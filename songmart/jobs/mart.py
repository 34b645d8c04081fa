"""Build the full star schema as a single release and expose it through SQL views."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from songmart.functions.bitmaps import count_distinct_in_bucket, bitmap_bucket
from songmart.functions.money import money_sum, zero_if_null
from songmart.operators.frames import create_literal_df, union_by_name
from songmart.operators.joins import lookup_join
from songmart.periods import AS_OF
from songmart.plans.dimensions import DIMENSION_KEYS, build_dimension
from songmart.plans.fact import SURROGATE_KEY_DIMENSIONS, build_fact_sales
from songmart.plans.sales import sum_columns
from songmart.plans.star import StoredStar
from songmart.plans.views import PUBLISH_LOCK, VIEWS, publish_view
from songmart.session import run_concurrently
from songmart.sources.shop import Shop
from songmart.storage.files import fingerprint_files, qualify_path
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch, resolve_output_folder

MART_TABLES = (*DIMENSION_KEYS, "fact_sales")

# Mart subdirectory that holds the materialized results of each release's persistent views.
STORED_VIEWS = "views"

SOURCE_TABLES = (
    "invoice_lines",
    "invoices",
    "shop_customers",
    "employees",
    "tracks",
    "albums",
    "artists",
    "genres",
)


class MartBuild:
    """A full rebuild of the mart in `mart_dir`. Readers see the previous release until it finishes.

    `source_version` identifies the source snapshot. If the last build of the same version was
    interrupted, this build reuses its completed tables. Tables built from a different source
    version are never reused.
    """

    def __init__(
        self, shop: Shop, mart_dir: str, source_version: str, as_of: date = AS_OF
    ):
        self.shop = shop
        self.as_of = as_of
        self.release = self.release_for(shop.spark, mart_dir, source_version, as_of)

    @staticmethod
    def release_for(
        spark: SparkSession, mart_dir: str, source_version: str, as_of: date
    ) -> Release:
        """Return the unpublished release that a build of this source version writes to."""
        return Release.begin(spark, mart_dir, f"{source_version}-{as_of}")

    def write_dimensions(self) -> None:
        """Write only the dimension tables. A later call to `finish` reuses them."""
        run_concurrently(self.shop.spark, self._write_dimension, DIMENSION_KEYS)

    def finish(self) -> Release:
        """Write any remaining tables and publish the mart."""
        independent_tables = [
            name for name in MART_TABLES if name not in SURROGATE_KEY_DIMENSIONS
        ]
        run_concurrently(self.shop.spark, self._write_table, independent_tables)
        self.release.publish()
        return self.release

    def _write_table(self, name: str) -> DataFrame:
        return (
            self._write_fact() if name == "fact_sales" else self._write_dimension(name)
        )

    def _write_dimension(self, name: str) -> DataFrame:
        with Scratch(self.shop.spark) as scratch:
            return self.release.write(
                name, lambda: build_dimension(name, self.shop, self.as_of, scratch)
            )

    def _write_fact(self) -> DataFrame:
        return self.release.write(
            "fact_sales", lambda: build_fact_sales(self.shop, self._write_dimension)
        )


def get_export_version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the export files that changes whenever any of them changes."""
    return fingerprint_files(
        spark, [f"{data_dir}/{name}.parquet" for name in SOURCE_TABLES]
    )


def build_from_export(
    spark: SparkSession, data_dir: str, mart_dir: str, as_of: date = AS_OF
) -> Release:
    """Rebuild the mart in `mart_dir` from the export in `data_dir`, or resume a partial build."""
    version = get_export_version(spark, data_dir)
    return MartBuild(Shop.open(spark, data_dir), mart_dir, version, as_of).finish()


def open_mart(spark: SparkSession, mart_dir: str) -> Release:
    """Return the latest published release in `mart_dir`."""
    return Release.latest(spark, mart_dir)


def publish_views(mart: Release) -> dict[str, DataFrame]:
    """Register the mart's tables and the five analysis views as temporary views.

    Returns each analysis view's DataFrame by name. Later publishes do not affect these DataFrames.
    """
    for name in MART_TABLES:
        mart.read(name).createOrReplaceTempView(name)
    return {name: publish_view(StoredStar(mart), name) for name in VIEWS}


def publish_to_catalog(
    spark: SparkSession, mart_dir: str, database: str = "analysis"
) -> DataFrame:
    """Create or replace persistent views over the latest release in `database`, and list them.

    Published releases are immutable, so the five analysis views are materialized once alongside
    the release, and dashboards that query them never scan the fact table. No view is replaced
    until all five are materialized.
    """
    if not database.isidentifier():
        raise ValueError(f"Not a plain database name: {database!r}")
    mart = open_mart(spark, mart_dir)
    view_results = Release(
        spark, f"{mart_dir}/{STORED_VIEWS}/{posixpath.basename(mart.path)}"
    )
    star = StoredStar(mart)
    run_concurrently(
        spark,
        lambda name: view_results.write(name, lambda: VIEWS[name].rows(star)),
        VIEWS,
    )

    def replace_view(name: str) -> None:
        if name in VIEWS:
            query = (
                f"{_table_scan_sql(view_results, name)} ORDER BY {VIEWS[name].order_by}"
            )
        else:
            query = _table_scan_sql(mart, name)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    run_concurrently(spark, replace_view, [*MART_TABLES, *VIEWS])
    return (
        spark.sql(f"SHOW VIEWS IN {database}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def query_mart(spark: SparkSession, mart_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the tables and analysis views of the latest published release."""
    with PUBLISH_LOCK:
        publish_views(open_mart(spark, mart_dir))
        return spark.sql(statement)


def row_counts(mart: Release) -> DataFrame:
    """Return the `row_count` of each mart table, read back from storage."""
    table_names = create_literal_df(
        mart.spark, [(name,) for name in MART_TABLES], "table_name string"
    )
    rows = union_by_name(
        mart.read(name).select(lit(name).alias("table_name")) for name in MART_TABLES
    )
    counts = rows.groupBy("table_name").agg(count("*").alias("row_count"))
    return table_names.join(counts, "table_name", "left").fillna(0)


def control_totals(mart: Release) -> DataFrame:
    """Return yearly control totals for the fact table, used to detect lost or duplicated sales."""
    return (
        lookup_join(mart.read("fact_sales"), mart.read("dim_date"), "date_id", "left")
        .groupBy("year", bitmap_bucket("sales_id"))
        .agg(
            count("*").alias("sale_count"),
            count_distinct_in_bucket("sales_id").alias("distinct_ids"),
            F.sum("quantity").alias("units"),
            money_sum("total").alias("revenue"),
        )
        .groupBy("year")
        .agg(*sum_columns("sale_count", "distinct_ids", "units", "revenue"))
    )


def build_star_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the eleven star schema tables and return their stored row counts.

    Intermediate data is cleaned up when the build ends. The export is not modified.
    """
    return row_counts(
        build_from_export(
            spark, data_dir, resolve_output_folder(spark, output_dir), as_of
        )
    )


def publish_analysis_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the mart, publish its five views, and return each view's row count and revenue."""
    mart = build_from_export(
        spark, data_dir, resolve_output_folder(spark, output_dir), as_of
    )

    def summarize_view(view_name: str, df: DataFrame) -> DataFrame:
        revenue_col = (
            "total_spending"
            if view_name == "customer_engagement_stats"
            else "total_revenue"
        )
        return df.agg(
            lit(view_name).alias("view_name"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(revenue_col)).alias("revenue"),
        )

    return union_by_name(
        summarize_view(view_name, df) for view_name, df in publish_views(mart).items()
    )


def _table_scan_sql(release: Release, name: str) -> str:
    """Build a query that reads a table directly from its Parquet files, usable in any session."""
    columns = ", ".join(release.read(name).columns)
    folders = (qualify_path(release.spark, folder) for folder in release.folders(name))
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders
    )
