"""Rebuild a single star schema table from an export, overwriting the existing table.

Each job writes its table to `output_dir` and returns the written rows. Use
`songmart.jobs.mart` to rebuild all tables together.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from songmart.periods import AS_OF
from songmart.plans.dimensions import build_dimension
from songmart.plans.fact import build_fact_sales
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch
from songmart.storage.table import open_table


def dim_albums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the album dimension with titles and artist IDs."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_albums")


def dim_artist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the artist dimension, including artists without albums."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_artist")


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension with nationality and typed age and gender placeholders."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_customers")


def dim_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the employee dimension with nationality and the age reached in the `as_of` year."""
    return _build_and_write_dimension(
        spark, data_dir, output_dir, "dim_employees", as_of
    )


def dim_track_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the track-to-genre bridge table."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_track_genre")


def dim_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the track dimension with names, authors and album titles."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_tracks")


def dim_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the genre dimension, including genres without tracks."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_genres")


def dim_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the employee address dimension with gapless surrogate keys."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_addresses")


def dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the invoice time dimension at one-second grain with gapless surrogate keys."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_time")


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the invoice date dimension with a calendar hierarchy and gapless surrogate keys."""
    return _build_and_write_dimension(spark, data_dir, output_dir, "dim_date")


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table: one numbered row per sale, with dimension foreign keys."""
    shop = Shop.open(spark, data_dir)
    with Scratch(spark) as scratch:

        def materialize_dimension(name: str) -> DataFrame:
            return scratch.keep(build_dimension(name, shop, scratch=scratch))

        fact_df = build_fact_sales(shop, materialize_dimension)
        return open_table(spark, output_dir, "fact_sales").replace(fact_df)


def _build_and_write_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    as_of: date = AS_OF,
) -> DataFrame:
    with Scratch(spark) as scratch:
        dimension_df = build_dimension(name, Shop.open(spark, data_dir), as_of, scratch)
        return open_table(spark, output_dir, name).replace(dimension_df)
