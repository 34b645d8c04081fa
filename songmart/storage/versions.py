"""Versioned directory naming for atomic, idempotent writes.

Each write goes to a new numbered directory, such as `000003.append.batch-2`, and is committed once
its `_SUCCESS` marker exists. An interrupted job therefore changes nothing, and writers never remove
files that a reader is using. Nothing is deleted: old versions are left to a retention policy.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from songmart.storage.files import exists, list_names

SUCCESS_MARKER = "_SUCCESS"

# Writer option that controls whether Spark creates the success marker on commit.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Write modes that produce a full snapshot. An "append" or "upsert" is a delta, and a "merge"
# replaces the preceding appends, back to the version named in its label.
FULL_WRITE_MODES = ("replace", "release")

_VERSION_NAME_PATTERN = re.compile(r"(\d+)\.([a-z]+)(?:\.([\w-]+))?")
_MERGE_LABEL_PATTERN = re.compile(r"tier(\d+)-from(\d+)")


@dataclass(frozen=True)
class Version:
    """The output directory of a single write. `label` is the idempotency key for reruns."""

    number: int
    mode: str
    label: str | None
    path: str

    @property
    def tier(self) -> int:
        """The compaction tier: how many times this version's rows have been merged."""
        return (
            int(_MERGE_LABEL_PATTERN.fullmatch(self.label)[1])
            if self.mode == "merge"
            else 0
        )

    @property
    def first_number(self) -> int:
        """The earliest version number covered by this version."""
        if self.mode == "merge":
            return int(_MERGE_LABEL_PATTERN.fullmatch(self.label)[2])
        return 0 if self.mode in FULL_WRITE_MODES else self.number


def list_versions(spark: SparkSession, base_dir: str) -> list[Version]:
    """List all versions in `base_dir`, including uncommitted ones, newest first."""
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, list_names(spark, base_dir))
    )
    versions = [Version(int(m[1]), m[2], m[3], f"{base_dir}/{m[0]}") for m in matches]
    return sorted(versions, key=lambda version: -version.number)


def next_version(
    spark: SparkSession, base_dir: str, mode: str, label: str | None
) -> Version:
    """Return the version that the next write to `base_dir` should create."""
    number = (
        max((version.number for version in list_versions(spark, base_dir)), default=0)
        + 1
    )
    dir_name = ".".join(filter(None, (f"{number:06d}", mode, label)))
    if not _VERSION_NAME_PATTERN.fullmatch(dir_name):
        raise ValueError(f"A label holds only letters, digits and dashes: {label!r}")
    return Version(number, mode, label, f"{base_dir}/{dir_name}")


def is_committed(spark: SparkSession, version: Version) -> bool:
    """Return whether `version` has a success marker. Readers ignore uncommitted versions."""
    return exists(spark, f"{version.path}/{SUCCESS_MARKER}")


def superseded(spark: SparkSession, base_dir: str) -> list[Version]:
    """Return the versions older than the last two committed snapshots.

    The previous snapshot is still needed by in-flight readers and replayed batches.
    """
    versions = list_versions(spark, base_dir)
    snapshots = [
        v for v in versions if v.mode in FULL_WRITE_MODES and is_committed(spark, v)
    ]
    return [
        v for v in versions if len(snapshots) > 1 and v.number < snapshots[1].number
    ]
