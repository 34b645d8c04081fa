"""A large table partitioned by year, with support for overwriting individual partitions."""

from pyspark.sql import DataFrame, SparkSession

from songmart.storage.files import exists, list_names, move_into, read_parquet, touch
from songmart.storage.versions import (
    SUCCESS_MARKER,
    Version,
    is_committed,
    list_versions,
    next_version,
)

# Write progress markers: new partitions are fully staged; old partitions have been moved out.
_STAGED = "_STAGED"
_CLEARED = "_CLEARED"


class YearPartitionedTable:
    """Plain Parquet partitioned as `rows/year=<year>`, with a separate partition for null years.

    An in-place overwrite deletes before it writes, so a failure could lose a partition. Instead,
    each write stages its partitions in a log entry, then swaps them with the old ones, which are
    retained in that entry. The next write completes any interrupted swap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._rows = f"{path}/rows"
        self._log = f"{path}/_log"

    def replace(self, rows: DataFrame, years: range | None = None) -> None:
        """Overwrite the partitions in `years` (all by default) with the matching `rows`."""
        if interrupted_entry := self._interrupted():
            self._exchange(interrupted_entry)
        label = None
        if years is not None:
            label = f"{years.start}-{years.stop - 1}"
            rows = rows.filter(rows["year"].between(years.start, years.stop - 1))
        entry = next_version(self.spark, self._log, "replace", label)
        rows.limit(0).write.parquet(f"{entry.path}/columns")
        rows.write.partitionBy("year").parquet(f"{entry.path}/new")
        touch(self.spark, f"{entry.path}/{_STAGED}")
        self._exchange(entry)

    def read(self) -> DataFrame:
        """Read all partitions. The result is valid only until the next write."""
        if self._interrupted():
            raise OSError(
                f"A load of {self._rows} is under way, or has to be run again"
            )
        if not (entries := self._finished()):
            raise FileNotFoundError(f"No finished write in {self._log}")
        schema = self.spark.read.parquet(f"{entries[0].path}/columns").schema
        return read_parquet(
            self.spark, [self._rows] if self._years_in(self._rows) else [], schema
        )

    def superseded(self) -> list[str]:
        """Return the directories containing replaced partitions."""
        backup_dirs = (f"{entry.path}/old" for entry in self._finished())
        return [path for path in backup_dirs if exists(self.spark, path)]

    def _finished(self) -> list[Version]:
        return [
            v
            for v in list_versions(self.spark, self._log)
            if is_committed(self.spark, v)
        ]

    def _interrupted(self) -> Version | None:
        for latest in list_versions(self.spark, self._log)[:1]:
            if exists(self.spark, f"{latest.path}/{_STAGED}") and not is_committed(
                self.spark, latest
            ):
                return latest
        return None

    def _exchange(self, entry: Version) -> None:
        if not exists(self.spark, f"{entry.path}/{_CLEARED}"):
            old_partitions = self._years_in(self._rows)
            if entry.label:
                first_year, last_year = map(int, entry.label.split("-"))
                old_partitions &= {
                    f"year={year}" for year in range(first_year, last_year + 1)
                }
            for partition in old_partitions:
                move_into(self.spark, f"{self._rows}/{partition}", f"{entry.path}/old")
            touch(self.spark, f"{entry.path}/{_CLEARED}")
        for partition in self._years_in(f"{entry.path}/new"):
            move_into(self.spark, f"{entry.path}/new/{partition}", self._rows)
        touch(self.spark, f"{entry.path}/{SUCCESS_MARKER}")

    def _years_in(self, directory: str) -> set[str]:
        return {
            name
            for name in list_names(self.spark, directory)
            if name.startswith("year=")
        }
