"""Change summary of the latest mart release, for downstream dashboard owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from songmart.operators.frames import create_literal_df, union_by_name
from songmart.sources.stored_mart import MART_COLUMNS
from songmart.storage.release import Release


def release_changes(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Count the keys `added`, `removed` and `changed` in each table by the latest release.

    A rebuild that reassigns sales keys shows up as many changed rows. Tables shared with the
    previous release are not scanned; for the others, only keys and checksums are shuffled.
    """
    releases = Release.published(spark, mart_dir)
    latest = next(releases, None)
    previous = next(releases, None)
    if previous is None:
        raise FileNotFoundError(f"There are no two releases in {mart_dir} to compare")

    def compute_checksums(release: Release, name: str, side: str) -> DataFrame:
        key, *value_columns = MART_COLUMNS[name]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        checksum = xxhash64(*value_columns, *map(isnull, value_columns)).alias(side)
        df = release.read(name).filter(
            lit(latest.folders(name) != previous.folders(name))
        )
        return df.select(lit(name).alias("table_name"), col(key).alias("key"), checksum)

    sides = {"old": previous, "new": latest}
    change_counts = (
        union_by_name(
            compute_checksums(sides[side], name, side)
            for side in sides
            for name in MART_COLUMNS
        )
        .groupBy("table_name", "key")
        .agg(*(F.max(side).alias(side) for side in sides))
        .groupBy("table_name")
        .agg(
            count_if(isnull("old")).alias("added"),
            count_if(isnull("new")).alias("removed"),
            count_if(col("old") != col("new")).alias("changed"),
        )
    )
    table_names = create_literal_df(spark, zip(MART_COLUMNS), "table_name string")
    return table_names.join(change_counts, "table_name", "left").fillna(0)
