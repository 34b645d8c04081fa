"""Atomic publishing of multiple tables as a single release."""

import json
import logging
import posixpath
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from songmart.storage.files import (
    exists,
    list_names,
    read_bytes,
    read_parquet,
    touch,
    write_bytes,
)
from songmart.storage.table import Table
from songmart.storage.versions import (
    SUCCESS_MARKER,
    is_committed,
    list_versions,
    next_version,
)

_SHARED_TABLES = "_shared_tables.json"

log = logging.getLogger(__name__)


class Release:
    """A versioned directory of tables that supersedes the previous release once published."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._parent = path.rpartition("/")[0]
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def begin(
        cls, spark: SparkSession, base_dir: str, label: str | None = None
    ) -> "Release":
        """Start a release, or resume the latest if it is unpublished and has the same `label`."""
        for latest in list_versions(spark, base_dir)[:1]:
            if (
                label is not None
                and latest.label == label
                and not is_committed(spark, latest)
            ):
                log.info("Resuming %s", latest.path)
                return cls(spark, latest.path)
        return cls(spark, next_version(spark, base_dir, "release", label).path)

    @classmethod
    def published(cls, spark: SparkSession, base_dir: str) -> Iterator["Release"]:
        """Iterate over the published releases in `base_dir`, newest first."""
        return (
            cls(spark, v.path)
            for v in list_versions(spark, base_dir)
            if is_committed(spark, v)
        )

    @classmethod
    def latest(cls, spark: SparkSession, base_dir: str) -> "Release":
        """Return the latest published release in `base_dir`."""
        for release in cls.published(spark, base_dir):
            return release
        raise FileNotFoundError(f"Nothing has been published in {base_dir}")

    def write(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write table `name` unless an interrupted run already committed it, then read it back."""
        table = Table(self.spark, f"{self.path}/{name}")
        if not table.exists():
            self._opened[name] = table.replace(build_df())
        return self.read(name)

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Write table `name` even if an interrupted run already committed it, then read it back."""
        self._opened[name] = Table(self.spark, f"{self.path}/{name}").replace(df)
        return self._opened[name]

    def share(self, tables: Mapping[str, tuple[list[str], StructType]]) -> None:
        """Register the paths and schemas of tables stored alongside this release. Call only once."""
        manifest = {
            name: {
                "folders": [posixpath.relpath(path, self._parent) for path in paths],
                "schema": schema.jsonValue(),
            }
            for name, (paths, schema) in tables.items()
        }
        write_bytes(
            self.spark, f"{self.path}/{_SHARED_TABLES}", json.dumps(manifest).encode()
        )
        self._shared = manifest

    def names(self) -> list[str]:
        """List all table names in this release, including shared tables."""
        own_names = (
            name
            for name in list_names(self.spark, self.path)
            if not name.startswith("_")
        )
        return [*own_names, *self._shared]

    def read(self, name: str) -> DataFrame:
        """Read table `name` from this release."""
        if name not in self._opened:
            shared_entry = self._shared.get(name)
            schema = (
                StructType.fromJson(shared_entry["schema"]) if shared_entry else None
            )
            self._opened[name] = read_parquet(self.spark, self.folders(name), schema)
        return self._opened[name]

    def folders(self, name: str) -> list[str]:
        """Return the directories containing the Parquet files of table `name`."""
        if name in self._shared:
            return [
                f"{self._parent}/{rel_path}"
                for rel_path in self._shared[name]["folders"]
            ]
        if paths := Table(self.spark, f"{self.path}/{name}").current_folders():
            return paths
        raise FileNotFoundError(f"There is no table {name} in {self.path}")

    def publish(self) -> None:
        """Commit this release, making it visible to readers."""
        touch(self.spark, f"{self.path}/{SUCCESS_MARKER}")
        log.info("Published %s", self.path)

    @cached_property
    def _shared(self) -> dict[str, dict]:
        path = f"{self.path}/{_SHARED_TABLES}"
        return (
            json.loads(read_bytes(self.spark, path)) if exists(self.spark, path) else {}
        )
