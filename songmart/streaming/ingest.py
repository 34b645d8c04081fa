"""Load CSV files into staging as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from songmart.jobs.staging import QUARANTINE, exclude_quarantined
from songmart.operators.frames import create_literal_df, union_by_name
from songmart.session import run_concurrently
from songmart.sources.csv_records import (
    STANDARD_FORMAT,
    CsvFormat,
    find_malformed_records,
    parse_records,
)
from songmart.sources.schemas import FILE_KINDS, SourceTable
from songmart.sources.stage import number_lines, read_stage_stream
from songmart.storage.table import open_table
from songmart.streaming.runner import (
    MAX_BATCH_BYTES,
    MicroBatch,
    checkpoint_path,
    start,
)


def start_csv_ingest(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append valid records from new files to their staging tables and quarantine the rest.

    A backlog is processed in micro-batches of whole files, each about `max_batch_bytes` in size.
    """
    quarantine = open_table(spark, output_dir, QUARANTINE)

    def process_batch(batch: MicroBatch) -> None:
        lines_df = number_lines(batch.arrived, batch.scratch)
        file_kinds = lines_df.select("file_kind").distinct().collect()
        malformed_df = quarantine.append(
            find_malformed_records(lines_df, csv_format), batch.label
        )
        valid_df = exclude_quarantined(
            lines_df, malformed_df, csv_format, batch.scratch
        )

        def append_to_staging(source: SourceTable) -> None:
            parsed_df = parse_records(valid_df, source, csv_format)
            open_table(spark, output_dir, source.name).append(parsed_df, batch.label)

        run_concurrently(
            spark, append_to_staging, [FILE_KINDS[kind] for (kind,) in file_kinds]
        )

    stream_df = read_stage_stream(spark, stage_dir, max_batch_bytes)
    return start(
        stream_df, process_batch, checkpoint_path(quarantine), trigger_interval
    )


def ingest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the loaded and quarantined rows for each file kind."""
    placeholder_rows = [(kind, None) for kind in FILE_KINDS]
    status_dfs = [
        create_literal_df(
            spark, placeholder_rows, "file_kind string, is_loaded boolean"
        )
    ]
    for kind, source in FILE_KINDS.items():
        if (staging_table := open_table(spark, output_dir, source.name)).exists():
            status_cols = lit(kind).alias("file_kind"), lit(True).alias("is_loaded")
            status_dfs.append(staging_table.read().select(*status_cols))
    if (quarantine := open_table(spark, output_dir, QUARANTINE)).exists():
        status_dfs.append(
            quarantine.read().select("file_kind", lit(False).alias("is_loaded"))
        )
    return (
        union_by_name(status_dfs)
        .groupBy("file_kind")
        .agg(
            count_if("is_loaded").alias("rows_loaded"),
            count_if(~col("is_loaded")).alias("rows_rejected"),
        )
    )
