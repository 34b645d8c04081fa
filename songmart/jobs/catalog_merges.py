"""Merge the catalog change feed into the album and artist dimension tables.

Albums are overwritten without history (SCD Type 1). Artists keep their original name (SCD Type 0).
Each merge is a single atomic, idempotent write: an interrupted merge leaves the dimension
unchanged, and repeating a completed merge is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, when

from songmart.operators.changes import changed, unseen
from songmart.operators.joins import lookup_join
from songmart.operators.ranking import first_per_group
from songmart.plans.dimensions import DIMENSION_KEYS, build_dimension
from songmart.sources.shop import Shop
from songmart.storage.table import Table, open_table

# Chronological sort key for updates. A null `changed_at` sorts as the oldest.
UPDATE_ORDER = ("changed_at", "update_id")


def latest_album_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per album, with the dimension and `UPDATE_ORDER` columns."""
    versions = updates.dropna(subset="album_id").select(
        "album_id", col("title").alias("album_title"), "artist_id", *UPDATE_ORDER
    )
    return first_per_group(
        versions, ["album_id"], [desc(name) for name in UPDATE_ORDER]
    )


def earliest_artist_names(updates: DataFrame) -> DataFrame:
    """Return each artist in `updates` with the name from their earliest update."""
    versions = updates.dropna(subset="artist_id").select(
        "artist_id", "artist_name", *UPDATE_ORDER
    )
    return first_per_group(versions, ["artist_id"], UPDATE_ORDER).drop(*UPDATE_ORDER)


def merge_albums(albums: Table, updates: DataFrame) -> DataFrame:
    """Upsert new and changed albums and return those rows. Nulls overwrite existing values."""
    latest = latest_album_updates(updates).drop(*UPDATE_ORDER)
    return albums.upsert(changed(latest, albums.read(like=latest), albums.key))


def merge_artists(artists: Table, updates: DataFrame) -> DataFrame:
    """Insert new artists with their earliest name and return the inserted rows."""
    earliest = earliest_artist_names(updates)
    return artists.append(unseen(earliest, artists.read(like=earliest), artists.key))


def albums_scd1_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge album changes into the dimension and return every album with its `outcome`."""
    shop = Shop.open(spark, data_dir)
    albums = _get_or_create_dimension(shop, output_dir, "dim_albums")
    existing_keys = albums.read().select("album_id", lit(True).alias("was_known"))
    upserted = merge_albums(albums, shop.table("catalog_updates"))
    outcomes = upserted.join(existing_keys, "album_id", "left").select(
        "album_id",
        when(col("was_known"), "updated").otherwise("inserted").alias("outcome"),
    )
    return (
        albums.read().join(outcomes, "album_id", "left").fillna("unchanged", "outcome")
    )


def artists_scd0_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new artists into the dimension and count ignored name changes per artist."""
    shop = Shop.open(spark, data_dir)
    artists = _get_or_create_dimension(shop, output_dir, "dim_artist")
    inserted = merge_artists(artists, shop.table("catalog_updates"))
    merged = artists.read()
    updates = shop.unique("catalog_updates", "artist_id", "artist_name")
    ignored_counts = (
        lookup_join(
            updates.withColumnRenamed("artist_name", "offered_name"),
            merged,
            "artist_id",
        )
        .filter(~col("offered_name").eqNullSafe(col("artist_name")))
        .groupBy("artist_id")
        .agg(count("*").alias("ignored_updates"))
    )
    return (
        merged.join(
            inserted.select("artist_id", lit(True).alias("is_new")), "artist_id", "left"
        )
        .join(ignored_counts, "artist_id", "left")
        .fillna({"is_new": False, "ignored_updates": 0})
    )


def _get_or_create_dimension(shop: Shop, output_dir: str | None, name: str) -> Table:
    """Open the dimension table, initializing it from the export if it does not exist."""
    table = open_table(shop.spark, output_dir, name, [DIMENSION_KEYS[name]])
    if not table.exists():
        table.replace(build_dimension(name, shop))
    return table
