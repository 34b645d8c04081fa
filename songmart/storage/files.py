"""File system helpers for any Hadoop-compatible file system configured in Spark."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from songmart.operators.frames import digest


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, absolute URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob `pattern`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file. Intended for small files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move `path` into `target_dir`, creating it if needed. Fail if the name is already taken."""
    file_system, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, f"{target_dir}/{source.getName()}")
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not move {path} into {target_dir}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths into one string in the JVM to fetch them all in a single Py4J call.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet from `paths`. Passing `schema` skips inference and allows empty input."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)


def file_stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    """Create a recursive file stream reader with about `max_batch_bytes` per micro-batch.

    `maxFileAge` is raised because by default Spark skips late files that are more than a week
    older than the newest one.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=max_batch_bytes,
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under `paths` without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return digest(files_df.select("path", "length", "modificationTime"))
