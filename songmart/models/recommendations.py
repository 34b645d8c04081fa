"""Track recommendations for customers and playlists.

Both are based on the tracks of other owners (customers or playlists). An owner with many tracks
in a genre is recommended that genre's most popular tracks. Global popularity is weighted like a
few extra tracks per owner, independent of genre, which handles cold starts.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from songmart.functions.calendar import is_before
from songmart.operators.frames import union_by_name
from songmart.operators.joins import lookup_join
from songmart.operators.suggestions import recommend_unowned_items
from songmart.periods import CURRENT_YEAR_START
from songmart.plans.playlists import playlist_entries, build_playlist_search
from songmart.plans.sales import sales_with_duplicates
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Weight of global popularity, as an equivalent number of owned tracks.
POPULARITY_WEIGHT = 5

# Playlists with at least this overlap are related, transitively. Tracks from related playlists
# are weighted by this factor relative to tracks from the same genre.
RELATED_OVERLAP = Fraction(1, 3)
RELATED_FACTOR = 4


def track_recommendations(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    before: date = CURRENT_YEAR_START,
) -> DataFrame:
    """Recommend tracks each customer has not bought, using only sales earlier than `before`."""
    shop = Shop.open(spark, data_dir).with_invoices_where(
        is_before("invoice_date", before)
    )
    scratch = Scratch(spark)
    purchases = sales_with_duplicates(
        shop, "customer_id", "track_id", "genre_id"
    ).distinct()
    owned_items = scratch.keep(purchases.toDF("owner", "item", "genre"))
    return _rank_recommendations(owned_items, ["genre"], count, scratch).select(
        col("owner").alias("customer_id"), "position", col("item").alias("track_id")
    )


def playlist_continuation(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend tracks to add to each non-empty playlist, ranked by score.

    `reason` gives the source of each recommendation: 'related' (overlapping playlists), 'genre'
    (playlists with the same genre) or 'popular' (popularity across all playlists).
    """
    scratch = Scratch(spark)
    entries = scratch.keep(playlist_entries(Shop.open(spark, data_dir), "genre_id"))
    components = build_playlist_search(entries, RELATED_OVERLAP, scratch).groups()
    roots = (
        components.select("root").distinct().select(col("root").alias("node"), "root")
    )
    related_groups = union_by_name([components, roots]).toDF("owner", "related")
    playlists = lookup_join(
        entries.toDF("owner", "item", "genre"), related_groups, "owner", "left"
    )
    recommendations = _rank_recommendations(
        playlists, ["related", "genre"], count, scratch
    )
    return recommendations.toDF(
        "playlist_id", "position", "track_id", "reason", "score"
    )


def _rank_recommendations(
    owned_items: DataFrame, group_cols: list[str], count: int, scratch: Scratch
) -> DataFrame:
    """Return each owner's top `count` items from the groups in `group_cols` and global popularity."""
    owned_count = col("held")
    weights = {
        "related": RELATED_FACTOR * owned_count,
        "genre": owned_count,
        "popular": lit(POPULARITY_WEIGHT),
    }
    selected_weights = {name: weights[name] for name in [*group_cols, "popular"]}
    return recommend_unowned_items(
        owned_items.withColumn("popular", lit(0)), selected_weights, count, scratch
    )
