"""Versioned Parquet tables with atomic writes."""

import logging
import math
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from songmart.operators.frames import union_by_name
from songmart.operators.joins import null_safe_join
from songmart.operators.ranking import first_per_group
from songmart.storage.files import read_parquet
from songmart.storage.scratch import resolve_output_folder
from songmart.storage.versions import (
    SUCCESS_MARKER_OPTION,
    Version,
    is_committed,
    list_versions,
    next_version,
)

# Compact upserts into a full snapshot once this many accumulate, to keep reads cheap.
MAX_PENDING_UPSERTS = 16

# Tiered compaction merges this many appends, or same-tier merges, into one directory. This keeps
# the directory count low as the table grows, while rewriting each row only once per tier.
FOLDERS_PER_MERGE = 8

log = logging.getLogger(__name__)


class Table:
    """A versioned Parquet table, made up of the latest full snapshot and subsequent deltas.

    Writes with a `label` are idempotent: a retry returns the rows already written.
    A table supports one writer at a time, and either appends or upserts (which require a `key`).
    Compacted appends are sorted by key, so selective reads can skip most of the data.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema: StructType | None = None

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows."""
        return self._write(df, "replace", label, partition_by)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and read back the written rows."""
        written_df = self._write(df, "append", label)
        while len(versions := self._newest_tier()) >= FOLDERS_PER_MERGE:
            tier_df = self._load(versions)
            merged_df = (
                tier_df.orderBy(*self.key) if self.key else tier_df.hint("rebalance")
            )
            self._write(
                merged_df,
                "merge",
                f"tier{versions[0].tier + 1}-from{versions[-1].first_number}",
            )
        return written_df

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert `df`, which must have one row per key, and read back the written rows."""
        if not self.key:
            raise ValueError(f"Upserts into {self.path} need a key")
        written_df = self._write(df, "upsert", label)
        if len(self._current()) > MAX_PENDING_UPSERTS:
            self.compact()
        return written_df

    def compact(self) -> None:
        """Rewrite the current rows as a single version."""
        self.replace(self.read())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def read(
        self, before: str | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to the write labelled `before` if committed.

        `like` supplies the schema. When given, a table that was never written reads as empty.
        """
        if like is not None:
            self._schema = like.schema
        active_versions = self._current(before)
        if not active_versions and like is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        base_versions = [
            version for version in active_versions if version.mode != "upsert"
        ]
        upsert_versions = [
            version for version in active_versions if version.mode == "upsert"
        ]
        if not upsert_versions:
            return self._load(base_versions)
        if not self.key:
            raise ValueError(f"{self.path} holds upserts, so reading it needs its key")
        updates_df = self._newest_rows(upsert_versions)
        if not base_versions:
            return updates_df
        unchanged_df = null_safe_join(
            self._load(base_versions), updates_df, self.key, "left_anti"
        )
        return union_by_name([unchanged_df, updates_df])

    def next_number(self, column: str) -> int:
        """Return the next surrogate key value for `column`, starting at 1."""
        max_value = self.read().agg(F.max(column)).first()[0] if self.exists() else None
        return (max_value or 0) + 1

    def current_folders(self) -> list[str]:
        """Return the directories of the active versions, newest first."""
        return [version.path for version in self._current()]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        partition_by: str | None = None,
    ) -> DataFrame:
        self._schema = df.schema
        version = self._labelled(label)
        if version is None:
            version = next_version(self.spark, self.path, mode, label)
            df.write.option(SUCCESS_MARKER_OPTION, True).parquet(
                version.path, partitionBy=partition_by
            )
            log.info("Wrote %s", version.path)
        written_df = self._load([version])
        # Restore the column order, since Spark puts partition columns last on read.
        return written_df.select(*df.columns) if partition_by else written_df

    def _labelled(self, label: str | None) -> Version | None:
        versions = list_versions(self.spark, self.path) if label else []
        return next(
            (v for v in versions if v.label == label and is_committed(self.spark, v)),
            None,
        )

    def _current(self, before: str | None = None) -> list[Version]:
        """Return the active committed versions back to the latest snapshot, newest first."""
        cutoff_version = self._labelled(before)
        upper_bound = cutoff_version.number if cutoff_version else math.inf
        active_versions = []
        for version in list_versions(self.spark, self.path):
            if version.number < upper_bound and is_committed(self.spark, version):
                active_versions.append(version)
                upper_bound = version.first_number
        return active_versions

    def _newest_tier(self) -> list[Version]:
        """Return the latest consecutive versions with the same write mode and compaction tier."""
        versions = self._current()
        mode_and_tier = versions[0].mode, versions[0].tier
        return list(
            takewhile(
                lambda version: (version.mode, version.tier) == mode_and_tier, versions
            )
        )

    def _load(self, versions: Sequence[Version]) -> DataFrame:
        df = read_parquet(
            self.spark, [version.path for version in versions], self._schema
        )
        self._schema = df.schema
        return df

    def _newest_rows(self, upsert_versions: Sequence[Version]) -> DataFrame:
        if len(upsert_versions) == 1:
            return self._load(upsert_versions)
        dfs = [
            self._load([v]).withColumn("_version", lit(v.number))
            for v in upsert_versions
        ]
        return first_per_group(union_by_name(dfs), self.key, [desc("_version")]).drop(
            "_version"
        )


def open_table(
    spark: SparkSession, base_dir: str | None, name: str, key: Sequence[str] = ()
) -> Table:
    """Open table `name` in `base_dir`, or a temporary table for this run if none is given."""
    return Table(spark, f"{resolve_output_folder(spark, base_dir)}/{name}", key)
