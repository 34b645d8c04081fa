"""Discover themes in users' playlists with topic modelling."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from songmart.models.genre_mix import MAX_GENRES, collect_genres, build_genre_vectors
from songmart.plans.playlists import playlist_entries
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Number of LDA iterations, each a full pass over all playlists.
UPDATES = 30

# A theme is named after its top genre and any others with at least this share of its weight.
MIN_NAMING_SHARE = 0.15


def playlist_themes(
    spark: SparkSession,
    data_dir: str,
    themes: int = 8,
    seed: int = 1,
    max_genres: int = MAX_GENRES,
) -> DataFrame:
    """Fit themes as mixtures of genres, and return each playlist's `weight` for every theme.

    Uses latent Dirichlet allocation, with playlists as documents and their tracks' genres as
    words. A playlist's weights sum to 1; playlists with no genres are omitted. Themes are
    numbered from 0, most common first. The model holds a theme-by-genre matrix on the driver, so
    more than `max_genres` genres raises an error.
    """
    shop = Shop.open(spark, data_dir)
    genres = collect_genres(shop, max_genres)
    counts = (
        playlist_entries(shop, "genre_id")
        .dropna()
        .groupBy("playlist_id", "genre_id")
        .count()
    )
    playlists = Scratch(spark).keep(
        build_genre_vectors(counts, "playlist_id", "count", genres)
    )
    if playlists.isEmpty():
        schema = "playlist_id bigint, theme int, theme_name string, weight double"
        return spark.createDataFrame([], schema)

    model = LDA(
        k=themes,
        seed=seed,
        maxIter=UPDATES,
        learningOffset=1.0,
        subsamplingRate=1.0,
    ).fit(playlists)
    topic_matrix = model.topicsMatrix().toArray().T
    theme_structs = (
        struct(
            lit(rank).alias("theme"),
            lit(_format_theme_name(topic_matrix[topic], genres)).alias("theme_name"),
            col("mix")[int(topic)].alias("weight"),
        )
        for rank, topic in enumerate(
            np.argsort(-topic_matrix.sum(axis=1), kind="stable")
        )
    )
    topic_distributions = model.transform(playlists).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    return topic_distributions.select("playlist_id", inline(array(*theme_structs)))


def _format_theme_name(weights: np.ndarray, genres: list[Row]) -> str:
    first, *others = np.argsort(-weights, kind="stable")
    top_indices = [
        first,
        *(
            index
            for index in others
            if weights[index] >= MIN_NAMING_SHARE * weights.sum()
        ),
    ]
    return " + ".join(
        genres[i].genre_name or f"genre {genres[i].genre_id}" for i in top_indices
    )
