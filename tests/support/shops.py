"""Write Parquet exports and staged CSV files from test rows."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from songmart.sources.schemas import FILE_KINDS, TABLES
from tests.support.dumps import DUMP_SCHEMAS

SCHEMAS = {
    name: to_arrow_schema(table.schema) for name, table in TABLES.items()
} | DUMP_SCHEMAS


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file with the schema of table `name`. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[name]), path)


def write_export(export_dir: Path, **tables: Iterable[dict]) -> str:
    """Write an export and return its path. Tables that are not given are written empty."""
    for name in SCHEMAS:
        write_table(export_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(export_dir)


def stage_csv_file(
    stage_dir: Path, kind: str, file_no: int, *records: str, header: str | None = None
) -> str:
    """Write one CSV file to `stage_dir`. `header` defaults to the expected header for `kind`."""
    lines = [header or ",".join(FILE_KINDS[kind].columns), *records]
    stage_dir.mkdir(parents=True, exist_ok=True)
    (stage_dir / f"{kind}-{file_no}.csv").write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )
    return str(stage_dir)


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sort_rows(frame.collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, matching the output of `rows_of`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
