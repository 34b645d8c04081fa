"""Convert per-genre counts into MLlib feature vectors."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from songmart.operators.frames import collect_at_most
from songmart.plans import dimensions
from songmart.sources.shop import Shop

# Vectors have one dimension per genre, and MLlib holds a model's vectors on the driver.
MAX_GENRES = 10_000


def collect_genres(shop: Shop, max_genres: int) -> list[Row]:
    """Collect the `genre_id` and `genre_name` of each vector dimension, in order."""
    genres = collect_at_most(dimensions.build_dim_genres(shop), max_genres, "genres")
    return sorted(genres, key=lambda genre: genre.genre_id)


def build_genre_vectors(
    counts: DataFrame,
    key_col: str,
    count_col: str,
    genres: list[Row],
    as_shares: bool = False,
) -> DataFrame:
    """Aggregate one row per `key_col` and `genre_id` into each key's total count and `features`."""
    by_genre = map_from_entries(collect_list(struct("genre_id", count_col)))
    aggregated = counts.groupBy(key_col).agg(
        by_genre.alias("by_genre"), F.sum(count_col).alias(count_col)
    )
    denominator = col(count_col) if as_shares else lit(1)
    features = transform(
        lit([genre.genre_id for genre in genres]).cast("array<bigint>"),
        lambda genre_id: coalesce(try_element_at("by_genre", genre_id), lit(0))
        / denominator,
    )
    return aggregated.select(
        key_col, count_col, array_to_vector(features).alias("features")
    )
