"""Playlist reports: composition, near-duplicate detection and track popularity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from songmart.functions.money import zero_if_null, safe_divide
from songmart.operators.graphs import walk_scores
from songmart.operators.joins import lookup_join
from songmart.plans.playlists import (
    playlist_entries,
    playlist_counts,
    build_playlist_search,
)
from songmart.plans.sales import track_catalog, sales_totals, sum_columns
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Minimum Jaccard similarity of two playlists' track sets for them to be near-duplicates.
NEAR_DUPLICATE_THRESHOLD = Fraction(1, 2)


def playlist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, duration, genre and artist counts, and main genre for each playlist.

    Empty playlists are included.
    """
    shop = Shop.open(spark, data_dir)
    entries = playlist_entries(shop, "genre_id", "album_id", "length_ms")
    genre_sort_key = when(
        col("genre_id").isNotNull(), struct(-col("track_count"), "genre_id")
    )
    playlist_stats = (
        entries.groupBy("playlist_id", "genre_id")
        .agg(
            count("*").alias("track_count"), F.sum("length_ms").alias("total_length_ms")
        )
        .groupBy("playlist_id")
        .agg(
            *sum_columns("track_count", "total_length_ms"),
            count("genre_id").alias("genre_count"),
            F.min(genre_sort_key)["genre_id"].alias("main_genre_id"),
        )
    )
    artist_counts = (
        lookup_join(entries, shop.unique("albums", "artist_id"), "album_id")
        .groupBy("playlist_id")
        .agg(count_distinct("artist_id").alias("artist_count"))
    )
    metric_columns = ["track_count", "total_length_ms", "genre_count", "artist_count"]
    return (
        shop.unique("playlists", "playlist_name")
        .join(playlist_stats, "playlist_id", "left")
        .join(artist_counts, "playlist_id", "left")
        .fillna(0, metric_columns)
        .select("playlist_id", "playlist_name", *metric_columns, "main_genre_id")
    )


def playlist_reach_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track counts and sales by the number of playlists a track appears in."""
    shop = Shop.open(spark, data_dir)
    tracks = track_catalog(shop, partitions=shop.track_partitions)
    track_reach = lookup_join(
        tracks, playlist_counts(shop), "track_id", "left", shop.line_partitions
    )
    return (
        lookup_join(
            track_reach,
            sales_totals(shop, "track_id"),
            "track_id",
            "left",
            shop.line_partitions,
        )
        .fillna(0, ["playlist_count", "sale_count"])
        .groupBy("playlist_count")
        .agg(
            count("*").alias("track_count"),
            count_if(col("sale_count") > 0).alias("sold_tracks"),
            *sum_columns("sale_count"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )


def playlist_overlap(
    spark: SparkSession, data_dir: str, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all pairs of near-duplicate playlists."""
    scratch = Scratch(spark)
    entries = scratch.keep(playlist_entries(Shop.open(spark, data_dir)))
    pairs = build_playlist_search(entries, threshold, scratch).pairs()
    return pairs.toDF(
        "playlist_a", "playlist_b", "shared_tracks", "all_tracks"
    ).withColumn("similarity", safe_divide("shared_tracks", "all_tracks"))


def playlist_families(
    spark: SparkSession, data_dir: str, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Assign each playlist to a family: its connected component in the near-duplicate graph."""
    shop = Shop.open(spark, data_dir)
    scratch = Scratch(spark)
    components = build_playlist_search(
        scratch.keep(playlist_entries(shop)), threshold, scratch
    ).groups()
    components = components.toDF("playlist_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    members = (
        shop.unique("playlists")
        .join(components, "playlist_id", "left")
        .withColumn("family_id", coalesce("family_id", "playlist_id"))
    )
    families = lookup_join(members, family_sizes, "family_id", "left").fillna(
        1, "family_size"
    )
    return families.select("playlist_id", "family_id", "family_size")


def track_playlist_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, restart: float = 0.15
) -> DataFrame:
    """Score the tracks in playlists by random walk with restart on the track-playlist graph."""
    edges = playlist_entries(Shop.open(spark, data_dir)).toDF("group", "item")
    scores = walk_scores(edges, steps, restart, Scratch(spark))
    return scores.toDF("track_id", "playlist_count", "score")
