"""Predict each track's genre by a weighted vote of related tracks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
)

from songmart.operators.joins import lookup_join
from songmart.operators.ranking import first_per_group
from songmart.plans.sales import track_catalog
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Vote weight shared among the other tracks with the same album, artist or composer.
VOTE_WEIGHTS = {"album_id": 1_000_000, "artist_id": 300_000, "composer": 100_000}

_VOTE_GROUP_KEY = ("votes", "value")


def track_genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's known genre, if any, and the genre predicted from related tracks.

    Counts are leave-one-out, excluding the track's own label, so a prediction that differs from
    the known genre flags a possible mislabel. Each group of related tracks is first aggregated to
    one count per genre, which avoids a pairwise self-join.
    """
    shop = Shop.open(spark, data_dir)
    tracks = track_catalog(shop, "genre_id", "album_id", "composer")
    tracks = lookup_join(tracks, shop.unique("albums", "artist_id"), "album_id", "left")
    tracks = Scratch(spark).keep(tracks.withColumnRenamed("genre_id", "known_genre_id"))
    top_genres = first_per_group(
        _compute_genre_votes(tracks), ["track_id"], [desc("votes"), "genre_id"]
    )
    predicted = coalesce("genre_id", _fallback_genre(tracks))
    return tracks.join(top_genres, "track_id", "left").select(
        "track_id", "known_genre_id", predicted.alias("predicted_genre_id")
    )


def _compute_genre_votes(tracks: DataFrame) -> DataFrame:
    """Compute `votes` per track and `genre_id`, as integers so that ties are exact."""
    group_keys = (
        struct(lit(weight).alias("votes"), col(column).cast("string").alias("value"))
        for column, weight in VOTE_WEIGHTS.items()
    )
    memberships = tracks.select(
        "track_id", "known_genre_id", inline(array(*group_keys))
    )
    genre_counts = (
        memberships.dropna()
        .groupBy(*_VOTE_GROUP_KEY, col("known_genre_id").alias("genre_id"))
        .count()
        .groupBy(*_VOTE_GROUP_KEY)
        .agg(
            collect_list(struct("genre_id", "count")).alias("by_genre"),
            F.sum("count").alias("labelled"),
        )
    )
    known_genre = col("known_genre_id")
    others_in_genre = col("count") - known_genre.eqNullSafe(col("genre_id")).cast("int")
    others_labelled = col("labelled") - known_genre.isNotNull().cast("int")
    return (
        lookup_join(memberships, genre_counts, _VOTE_GROUP_KEY)
        .select("*", inline("by_genre"))
        .filter(others_in_genre > 0)
        .groupBy("track_id", "genre_id")
        .agg(
            F.sum(floor(col("votes") * others_in_genre / (others_labelled + 1))).alias(
                "votes"
            )
        )
    )


def _fallback_genre(tracks: DataFrame) -> Column:
    """Return the fallback for a track with no votes: the other tracks' most common genre, or null."""
    counts = tracks.dropna(subset="known_genre_id").groupBy("known_genre_id").count()
    top_two = [
        tuple(row) for row in counts.orderBy(desc("count"), "known_genre_id").take(2)
    ]
    (top_genre, top_count), (second_genre, second_count) = (top_two + [(None, 0)] * 2)[
        :2
    ]
    margin = top_count - 1 - second_count
    remains_top = margin > 0 or (
        margin == 0 and second_genre is not None and top_genre < second_genre
    )
    leave_one_out_genre = lit(top_genre if remains_top else second_genre)
    has_top_genre = col("known_genre_id") == lit(top_genre)
    return (
        when(has_top_genre, leave_one_out_genre).otherwise(lit(top_genre)).cast("long")
    )
