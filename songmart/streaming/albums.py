"""Apply a stream of catalog changes to the stored album dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from songmart.jobs.catalog_merges import UPDATE_ORDER, latest_album_updates
from songmart.operators.changes import newer
from songmart.plans import dimensions
from songmart.sources.shop import Shop
from songmart.storage.table import Table, open_table
from songmart.streaming.runner import MicroBatch, checkpoint_path, start

_VERSION_COLUMNS = {name: f"last_{name}" for name in UPDATE_ORDER}


def streamed_albums_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the album dimension table maintained by `start_album_upserts`."""
    return open_table(spark, output_dir, "dim_albums", ["album_id"])


def start_album_upserts(
    updates_df: DataFrame,
    shop: Shop,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert album changes into the dimension, seeding it from the shop's albums on the first run.

    Each row records the `last_changed_at` and `last_update_id` of its source update, so a
    late-arriving older change never overwrites a newer one.
    """
    table = streamed_albums_table(shop.spark, output_dir)
    if not table.exists():
        null_version_cols = {
            target_col: lit(None).cast(updates_df.schema[source_col].dataType)
            for source_col, target_col in _VERSION_COLUMNS.items()
        }
        table.replace(dimensions.build_dim_albums(shop).withColumns(null_version_cols))

    def process_batch(batch: MicroBatch) -> None:
        latest_df = latest_album_updates(batch.rows).withColumnsRenamed(
            _VERSION_COLUMNS
        )
        existing_df = table.read(like=latest_df)
        table.upsert(
            newer(latest_df, existing_df, table.key, list(_VERSION_COLUMNS.values())),
            batch.label,
        )

    return start(updates_df, process_batch, checkpoint_path(table), trigger_interval)
