"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from songmart.storage.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate data is mostly IDs, for which dictionary encoding is wasted work. Disabling it
# also makes file size a better estimate of broadcast cost for the planner.
_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="songmart-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


class Scratch:
    """A per-job temporary directory for intermediate results that are read more than once.

    When used as a context manager, the directory is deleted on exit. A job that returns a
    DataFrame backed by it must leave it open; it is then deleted when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{resolve_shared_folder(spark)}/songmart-{uuid.uuid4().hex}"
        self._file_system, self._location = resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def new_path(self, prefix: str = "rows") -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{prefix}-{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` to Parquet and read them back.

        This truncates the lineage, freezes non-deterministic columns, and gives the planner
        accurate size statistics for choosing broadcast joins.
        """
        path = self.new_path()
        rows.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a scratch path that is deleted on application exit."""
    return output_dir or Scratch(spark).new_path("output")
