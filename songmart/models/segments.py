"""Segment customers by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from songmart.models.genre_mix import MAX_GENRES, collect_genres, build_genre_vectors
from songmart.plans.sales import sale_counts
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Training converges once no centroid moves farther than this; a centroid's entries sum to 1.
TOLERANCE = 1e-3
MAX_ITERATIONS = 200


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 8,
    seed: int = 1,
    max_genres: int = MAX_GENRES,
) -> DataFrame:
    """Cluster customers with k-means on each genre's share of their purchases.

    The model holds a segment-by-genre matrix on the driver, so more than `max_genres` genres
    raises an error.
    """
    shop = Shop.open(spark, data_dir)
    genres = collect_genres(shop, max_genres)
    counts = sale_counts(shop, "customer_id", "genre_id").filter(
        col("genre_id").isNotNull()
    )
    profiles = Scratch(spark).keep(
        build_genre_vectors(counts, "customer_id", "sale_count", genres, as_shares=True)
    )
    if profiles.isEmpty():
        return profiles.select("customer_id", "sale_count", lit(0).alias("segment"))
    k_means = KMeans(
        k=segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return k_means.fit(profiles).transform(profiles).drop("features")
