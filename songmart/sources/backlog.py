"""Incremental loading of a job's unprocessed stage files, batched in delivery order."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from songmart.operators.frames import create_literal_df
from songmart.session import run_concurrently
from songmart.sources.csv_records import FILE_KEY, CsvFormat, parse_valid_records
from songmart.sources.schemas import FILE_KINDS
from songmart.sources.stage import FILE_ID_SCHEMA, read_stage
from songmart.storage.scratch import Scratch
from songmart.storage.table import Table

# Maximum number of loads per backlog. Splitting it limits the work lost if a run is interrupted.
LOADS = 2


@dataclass(frozen=True)
class Load:
    """A batch of valid `records` from consecutive deliveries, keyed by file kind.

    `first` is the lowest file number in the batch. `newest` is the job's high-water mark: the
    highest file number so far, which comes from an earlier load if these files arrived late.
    """

    records: dict[str, DataFrame]
    first: int
    newest: int


def backlog(
    checkpoint_table: Table,
    stage_dir: str,
    kinds: Sequence[str],
    csv_format: CsvFormat,
    loads: int = LOADS,
) -> Iterator[Load]:
    """Yield up to `loads` batches from the files of `kinds` not yet listed in `checkpoint_table`.

    No other files are opened. A load's files are marked as processed only when the caller advances
    the iterator, so an interrupted load is replayed. The first run yields a load even if no files
    match, so that the job's tables are created.
    """
    spark = checkpoint_table.spark
    processed_files = (
        set(checkpoint_table.read().collect()) if checkpoint_table.exists() else set()
    )
    with Scratch(spark) as scratch:
        lines = read_stage(spark, stage_dir, scratch, kinds, processed_files)
        pending_files = lines.select(*FILE_KEY).distinct().collect()
        if processed_files and not pending_files:
            return

        def materialize_valid_records(kind: str) -> DataFrame:
            return scratch.keep(
                parse_valid_records(lines, FILE_KINDS[kind], csv_format)
            )

        records = dict(
            zip(kinds, run_concurrently(spark, materialize_valid_records, kinds))
        )
        file_numbers = sorted({file.file_no for file in pending_files}) or [0]
        batch_size = -(-len(file_numbers) // loads)
        for start in range(0, len(file_numbers), batch_size):
            first, last = (
                file_numbers[start],
                file_numbers[start : start + batch_size][-1],
            )
            is_in_batch = col("file_no").between(first, last)
            batch_records = {
                kind: df.filter(is_in_batch) for kind, df in records.items()
            }
            yield Load(
                batch_records,
                first,
                max([last, *(file.file_no for file in processed_files)]),
            )
            if batch_files := [
                file for file in pending_files if first <= file.file_no <= last
            ]:
                checkpoint_table.append(
                    create_literal_df(spark, batch_files, FILE_ID_SCHEMA).coalesce(1)
                )
