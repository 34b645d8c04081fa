"""Maintenance jobs for stored tables. These jobs never delete files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from songmart.storage.release import Release
from songmart.storage.table import Table
from songmart.storage.versions import is_committed, list_versions, superseded
from songmart.storage.yearly import YearPartitionedTable


def compact_table(
    spark: SparkSession, table_dir: str, key: Sequence[str] = ()
) -> DataFrame:
    """Compact a table into a single directory.

    Do not run this while another job is writing to the table. Tables with upserts require `key`.
    """
    table = Table(spark, table_dir, key)
    table.compact()
    return table.read()


def superseded_folders(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the superseded directories of a table or mart that a retention policy may delete.

    An old mart release is excluded as long as a newer one references any of its tables.
    """
    old_versions = superseded(spark, table_dir)
    active_releases = (
        Release(spark, version.path)
        for version in list_versions(spark, table_dir)
        if version.mode == "release"
        and version not in old_versions
        and is_committed(spark, version)
    )
    in_use = [
        folder
        for release in active_releases
        for name in release.names()
        for folder in release.folders(name)
    ]
    unused = [
        v.path
        for v in old_versions
        if not any(path.startswith(f"{v.path}/") for path in in_use)
    ]
    folders = [*unused, *YearPartitionedTable(spark, table_dir).superseded()]
    return spark.createDataFrame(zip(folders), "folder string")
