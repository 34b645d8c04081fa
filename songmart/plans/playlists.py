"""Valid playlist entries: distinct playlist-track pairs where both the playlist and track exist."""

from fractions import Fraction

from pyspark.sql import DataFrame

from songmart.operators.joins import lookup_join
from songmart.operators.salting import balanced_counts
from songmart.operators.similarity import SetSimilaritySearch
from songmart.plans.sales import with_track
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch


def playlist_entries(shop: Shop, *columns: str) -> DataFrame:
    """Return `playlist_id`, `track_id` and the requested track `columns` for each valid entry."""
    valid_entries = with_track(_entries_with_known_playlist(shop), shop, *columns)
    return valid_entries.select("playlist_id", "track_id", *columns)


def playlist_counts(shop: Shop) -> DataFrame:
    """Return the `playlist_count` per track id, including ids missing from the tracks table."""
    track_ids = _entries_with_known_playlist(shop).select("track_id")
    counts = balanced_counts(
        track_ids, ["track_id"], shop.entry_partitions, shop.table("playlist_tracks")
    )
    return counts.withColumnRenamed("count", "playlist_count")


def build_playlist_search(
    entries: DataFrame, threshold: Fraction, scratch: Scratch
) -> SetSimilaritySearch:
    """Build a similarity search over playlists' track sets from materialized `playlist_entries`."""
    owner_items = entries.select("playlist_id", "track_id").toDF("owner", "item")
    return SetSimilaritySearch(owner_items, threshold, scratch)


def _entries_with_known_playlist(shop: Shop) -> DataFrame:
    entries = shop.unique("playlist_tracks", partitions=shop.entry_partitions)
    return lookup_join(entries, shop.unique("playlists"), "playlist_id")
