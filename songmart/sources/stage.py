"""Readers for the stage, the landing directory for CSV deliveries.

File names consist of the file kind and a delivery sequence number, such as `invoice-12.csv`;
`invoice.csv` is number 1. Files may be compressed (`invoice-12.csv.gz`). A very large file may be
delivered as a directory of that name containing part files, ordered by name. Partition directories
written by Spark, such as `file=invoice-12.csv`, are also supported. Any other name is skipped,
with a warning if it looks like a CSV file.

The stage may also contain `csv_lines.parquet`, in which files are already split into numbered
lines. This is the format used by the shop's export.
"""

import logging
import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from songmart.operators.frames import create_literal_df, union_by_name
from songmart.operators.joins import lookup_join
from songmart.sources.csv_records import FILE_KEY, HEADER_LINE
from songmart.sources.schemas import FILE_KINDS, TABLES
from songmart.storage.files import exists, file_stream_reader, list_names, read_parquet
from songmart.storage.scratch import Scratch

NUMBERED_LINES_FILE = "csv_lines.parquet"

# A file is identified by its kind and sequence number.
FileId = tuple[str, int]
FILE_ID_SCHEMA = "file_kind string, file_no long"

_CSV_GLOB = "*.csv*"
_FILE_NAME_PATTERN = r"^(?:\w+=)?([a-z]+)(?:[-_]([0-9]{1,18}))?\.csv(?:\.(?:gz|bz2))?$"
_BLOCK_KEY = (*FILE_KEY, "part", "block_start")
_LINES_TABLE = TABLES["csv_lines"]

log = logging.getLogger(__name__)


def list_stage(spark: SparkSession, stage_dir: str) -> dict[FileId, str]:
    """Return the stage's CSV file names by file ID. Raise ValueError on duplicate IDs."""
    files, skipped_names = {}, []
    for name in list_names(spark, stage_dir):
        match = re.match(_FILE_NAME_PATTERN, name, re.ASCII)
        if match and match[1] in FILE_KINDS:
            existing_name = files.setdefault((match[1], int(match[2] or 1)), name)
            if existing_name != name:
                raise ValueError(
                    f"{existing_name} and {name} in {stage_dir} have the same number"
                )
        elif ".csv" in name.lower() and not name.startswith("."):
            skipped_names.append(name)
    if skipped_names:
        log.warning(
            "Passing over in %s, for their names: %s",
            stage_dir,
            ", ".join(skipped_names),
        )
    return files


def read_stage(
    spark: SparkSession,
    stage_dir: str,
    scratch: Scratch,
    kinds: Collection[str] = tuple(FILE_KINDS),
    processed_files: Collection[FileId] = (),
) -> DataFrame:
    """Read the stage's files as rows of `(file_kind, file_no, line_no, line_text)`.

    Only files of the given `kinds` that are not in `processed_files` are opened. An empty file is
    read as one empty line. An empty stage raises FileNotFoundError, since loading from it would
    overwrite the tables with empty ones.
    """
    files = list_stage(spark, stage_dir)
    parquet_path = f"{stage_dir}/{NUMBERED_LINES_FILE}"
    parquet_paths = [parquet_path] if exists(spark, parquet_path) else []
    if not parquet_paths and not files:
        raise FileNotFoundError(f"No CSV files in {stage_dir}")
    is_requested_kind = col("file_kind").isin(*kinds)
    lines = read_parquet(spark, parquet_paths, _LINES_TABLE.schema).filter(
        is_requested_kind
    )
    if parquet_paths and files:
        if duplicate := lookup_join(
            lines, create_literal_df(spark, files, FILE_ID_SCHEMA), FILE_KEY
        ).first():
            raise ValueError(
                f"{files[duplicate.file_kind, duplicate.file_no]} is also in {parquet_path}"
            )
    if parquet_paths and processed_files:
        lines = lookup_join(
            lines,
            create_literal_df(spark, processed_files, FILE_ID_SCHEMA),
            FILE_KEY,
            "left_anti",
        )
    pending_files = {
        file: name
        for file, name in files.items()
        if file[0] in kinds and file not in processed_files
    }
    return (
        union_by_name([lines, _read_files(stage_dir, pending_files, scratch)])
        if pending_files
        else lines
    )


def read_stage_stream(
    spark: SparkSession, stage_dir: str, max_batch_bytes: int
) -> DataFrame:
    """Read the stage as a stream. Use `number_lines` to assign line numbers in each micro-batch.

    Files must appear atomically, e.g. by being written elsewhere and then moved in. Two files with
    the same kind and number are both read, each numbered from line 1, even if they arrive together.
    """
    text_stream = file_stream_reader(spark, max_batch_bytes).text(
        f"{stage_dir}/{_CSV_GLOB}"
    )
    parquet_reader = file_stream_reader(spark, max_batch_bytes).schema(
        _LINES_TABLE.schema
    )
    return union_by_name(
        [
            _with_file_metadata(text_stream),
            parquet_reader.parquet(f"{stage_dir}/{NUMBERED_LINES_FILE}*"),
        ]
    )


def number_lines(raw_lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign `line_no` to freshly read lines without requiring one task to read a whole file.

    Spark reads large files in blocks and preserves order within each. A line's number is its
    position in the block plus the line count of earlier blocks, so only one row per block is
    shuffled.
    """
    return _apply_block_offsets(*_compute_block_offsets(raw_lines, scratch))


def _read_files(
    stage_dir: str, files: Mapping[FileId, str], scratch: Scratch
) -> DataFrame:
    paths = [f"{stage_dir}/{name}" for name in files.values()]
    text_df = scratch.spark.read.text(paths, recursiveFileLookup=True)
    indexed_lines, block_offsets = _compute_block_offsets(
        _with_file_metadata(text_df), scratch
    )
    lines = _apply_block_offsets(indexed_lines, block_offsets)
    if (
        empty_files := files.keys()
        - block_offsets.select(*FILE_KEY).distinct().collect()
    ):
        blank_line = {"line_no": lit(HEADER_LINE), "line_text": lit("")}
        return union_by_name(
            [
                lines,
                create_literal_df(
                    scratch.spark, empty_files, FILE_ID_SCHEMA
                ).withColumns(blank_line),
            ]
        )
    return lines


def _compute_block_offsets(
    raw_lines: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return lines with a row ID (`place`) and per-block offsets (`shift`) from ID to `line_no`."""
    known_lines = raw_lines.filter(col("file_kind").isin(*FILE_KINDS))
    indexed_lines = scratch.keep(
        known_lines.withColumn("place", monotonically_increasing_id()), "file_kind"
    )
    file_window = Window.partitionBy(*FILE_KEY, _file_name(col("part"))).orderBy(
        "part", "block_start"
    )
    first_line_no = F.sum("lines").over(file_window) - col("lines") + 1
    block_offsets = scratch.keep(
        indexed_lines.groupBy(*_BLOCK_KEY)
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(*_BLOCK_KEY, (first_line_no - col("first_place")).alias("shift"))
    )
    return indexed_lines, block_offsets


def _apply_block_offsets(
    indexed_lines: DataFrame, block_offsets: DataFrame
) -> DataFrame:
    line_no = coalesce("line_no", col("place") + col("shift"))
    numbered_lines = lookup_join(
        indexed_lines, block_offsets, _BLOCK_KEY, "left"
    ).withColumn("line_no", line_no)
    return numbered_lines.select(*_LINES_TABLE.columns)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's file kind, file number, source `part` file and block start offset."""
    part = substring_index("_metadata.file_path", "/", -2)
    name = _file_name(part)
    file_no = nullif(regexp_extract(name, _FILE_NAME_PATTERN, 2), lit(""))
    return text_df.select(
        regexp_extract(name, _FILE_NAME_PATTERN, 1).alias("file_kind"),
        coalesce(file_no.cast("long"), lit(1)).alias("file_no"),
        lit(None).cast("long").alias("line_no"),
        col("value").alias("line_text"),
        part.alias("part"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def _file_name(part: Column) -> Column:
    """Extract the delivered file's name from the last two components of the input path."""
    parent_dir = substring_index(part, "/", 1)
    return when(parent_dir.endswith(".csv"), parent_dir).otherwise(
        substring_index(part, "/", -1)
    )
