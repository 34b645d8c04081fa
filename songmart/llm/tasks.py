"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from songmart.storage.files import write_bytes
from songmart.storage.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 * 2**20

_ARCHIVE_NAME = "songmart-tasks.zip"

# Spark rejects a second file with the same name, so concurrent jobs must not both add the archive.
_SHIP_LIBRARY_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow`, shipping this library first so it need not be installed on the executors."""
    with _SHIP_LIBRARY_LOCK:
        _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_bytes(
    batches: Batches, column: str = "text", size: int = BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries so that each holds about `size` bytes of `column`."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // size
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text; nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _ship_library(spark: SparkSession) -> None:
    """Send this library's modules to the executors, once per application."""
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(files("songmart"), "songmart"):
            archive.writestr(name, source)
    path = f"{Scratch(spark).new_path('code')}/{_ARCHIVE_NAME}"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
