"""Catalog sales reports for tracks, albums and artists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from songmart.functions.bitmaps import count_distinct_in_bucket, bitmap_bucket
from songmart.functions.money import zero_if_null
from songmart.operators.frames import repartition_by_keys
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import compute_cumulative_counts
from songmart.operators.ranking import top_n_per_group
from songmart.plans import dimensions
from songmart.plans.playlists import playlist_counts
from songmart.plans.sales import (
    track_catalog,
    sales_totals,
    sales_with_duplicates,
    sum_columns,
)
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch


def artist_album_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return album revenue, artist revenue and rank within the artist for each album with sales.

    Albums with equal revenue share a rank. Ranks are derived from cumulative counts to avoid a
    skewed window partitioned by artist, since one "artist" may own a large share of compilations.
    """
    shop = Shop.open(spark, data_dir)
    album_sales = (
        sales_totals(shop, "track_id", "album_id")
        .groupBy("album_id")
        .agg(*sum_columns("units"), zero_if_null(F.sum("revenue")).alias("revenue"))
        .join(dimensions.build_dim_albums(shop), "album_id")
    )
    albums = Scratch(spark).keep(
        lookup_join(album_sales, dimensions.build_dim_artist(shop), "artist_id")
    )
    artist_totals = albums.groupBy("artist_id").agg(
        F.sum("revenue").alias("artist_revenue")
    )
    cumulative_counts = compute_cumulative_counts(albums, "revenue", by=["artist_id"])
    ranked = lookup_join(
        lookup_join(albums, cumulative_counts, ["artist_id", "revenue"]),
        artist_totals,
        "artist_id",
    )
    return ranked.select(
        "album_id",
        "album_title",
        "artist_id",
        "artist_name",
        coalesce("units", lit(0)).alias("units"),
        "revenue",
        "artist_revenue",
        (col("total") - col("at_most") + 1).cast("int").alias("album_rank"),
    )


def top_tracks_per_genre_year(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top `count` tracks by units sold for each genre and year."""
    shop = Shop.open(spark, data_dir)
    track_sales = (
        sales_totals(shop, "track_id", "track_name", "genre_id", "year")
        .filter(col("genre_id").isNotNull() & col("year").isNotNull())
        .fillna(0, "units")
    )
    top_tracks = top_n_per_group(
        track_sales, ["genre_id", "year"], [desc("units"), "track_id"], count
    )
    return top_tracks.select(
        "genre_id", "year", "position", "track_id", "track_name", "units"
    )


def whole_album_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices and the customers whose purchases cover each multi-track album in full."""
    shop = Shop.open(spark, data_dir)
    albums = (
        track_catalog(shop, "album_id")
        .groupBy("album_id")
        .agg(F.count("*").alias("track_count"))
        .filter(col("track_count") >= 2)
        .join(shop.unique("albums"), "album_id", "left_semi")
    )
    sales = sales_with_duplicates(
        shop, "invoice_id", "customer_id", "album_id", "track_id"
    )
    repartitioned_sales = repartition_by_keys(
        sales, shop.line_partitions, "customer_id", "album_id"
    )

    def build_track_count_histogram(
        lines: DataFrame, group_key: str, count_alias: str
    ) -> DataFrame:
        return (
            lines.groupBy(group_key, "album_id", bitmap_bucket("track_id"))
            .agg(count_distinct_in_bucket("track_id").alias("track_count"))
            .groupBy(group_key, "album_id")
            .agg(*sum_columns("track_count"))
            .groupBy("album_id", "track_count")
            .agg(F.count("*").alias(count_alias))
        )

    join_keys = ["album_id", "track_count"]
    return (
        albums.join(
            build_track_count_histogram(sales, "invoice_id", "whole_invoices"),
            join_keys,
            "left",
        )
        .join(
            build_track_count_histogram(
                repartitioned_sales, "customer_id", "whole_customers"
            ),
            join_keys,
            "left",
        )
        .fillna(0)
    )


def unsold_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks with no sales and the number of playlists containing each."""
    shop = Shop.open(spark, data_dir)
    return (
        track_catalog(shop, "track_name", "album_id")
        .join(
            sales_with_duplicates(shop, "track_id").distinct(), "track_id", "left_anti"
        )
        .join(playlist_counts(shop), "track_id", "left")
        .fillna(0, "playlist_count")
    )
