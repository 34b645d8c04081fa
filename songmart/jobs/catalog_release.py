"""Apply catalog changes to a published mart without rebuilding it."""

from pyspark.sql import DataFrame, SparkSession

from songmart.jobs.catalog_merges import (
    UPDATE_ORDER,
    earliest_artist_names,
    latest_album_updates,
)
from songmart.jobs.mart import (
    build_from_export,
    open_mart,
    publish_to_catalog,
    query_mart,
)
from songmart.operators.changes import unseen
from songmart.operators.frames import union_by_name
from songmart.session import run_concurrently
from songmart.sources.shop import Shop
from songmart.storage.release import Release
from songmart.storage.scratch import resolve_output_folder

# Sales per album, with its artist and the number of tracks that still have an outdated album title.
ALBUM_SALES_SQL = """
WITH track_sales AS (
    SELECT track_id, count(*) AS sale_count, sum(total) AS revenue FROM fact_sales GROUP BY track_id
), title_sales AS (
    SELECT album_id, playlist_name,
        count(*) AS tracks, sum(sale_count) AS sale_count, sum(revenue) AS revenue
    FROM dim_tracks LEFT JOIN track_sales USING (track_id)
    GROUP BY album_id, playlist_name
)
SELECT album_id, album_title, artist_id, artist_name,
    coalesce(sum(tracks), 0) AS track_count,
    coalesce(sum(tracks) FILTER (WHERE NOT playlist_name <=> album_title), 0) AS old_title_tracks,
    coalesce(sum(sale_count), 0) AS sale_count,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM dim_albums LEFT JOIN dim_artist USING (artist_id) LEFT JOIN title_sales USING (album_id)
GROUP BY album_id, album_title, artist_id, artist_name
"""


def apply_catalog_updates(
    spark: SparkSession, mart_dir: str, updates: DataFrame
) -> Release:
    """Upsert the latest album updates, insert new artists and publish a new mart release.

    All other tables are shared with the previous release, so the fact table is neither scanned nor
    rewritten. Publishing is atomic: readers see both changes, or neither if the run is interrupted.
    """
    previous = open_mart(spark, mart_dir)
    albums = previous.read("dim_albums")
    artists = previous.read("dim_artist")
    latest = latest_album_updates(updates).drop(*UPDATE_ORDER)
    new_artists = unseen(earliest_artist_names(updates), artists, ["artist_id"])
    merged = {
        "dim_albums": union_by_name(
            [albums.join(latest, "album_id", "left_anti"), latest]
        ),
        "dim_artist": union_by_name([artists, new_artists]),
    }
    release = Release.begin(spark, mart_dir)
    run_concurrently(
        spark, lambda name: release.write(name, lambda: merged[name]), merged
    )
    unchanged = [name for name in previous.names() if name not in merged]
    schemas = run_concurrently(
        spark, lambda name: previous.read(name).schema, unchanged
    )
    release.share(
        {
            name: (previous.folders(name), schema)
            for name, schema in zip(unchanged, schemas)
        }
    )
    release.publish()
    return release


def mart_catalog_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply the export's catalog changes to the mart and return album sales with updated titles.

    If `output_dir` has no published release, the mart is first built from the export. Tracks keep
    the album title they were loaded with; `old_title_tracks` counts those where it is outdated.
    """
    mart_dir = resolve_output_folder(spark, output_dir)
    if not any(Release.published(spark, mart_dir)):
        build_from_export(spark, data_dir, mart_dir)
    apply_catalog_updates(
        spark, mart_dir, Shop.open(spark, data_dir).table("catalog_updates")
    )
    if database is not None:
        publish_to_catalog(spark, mart_dir, database)
    return query_mart(spark, mart_dir, ALBUM_SALES_SQL)
