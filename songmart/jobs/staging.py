"""Load CSV deliveries into typed staging tables.

There are two error-handling modes. A strict load accepts or rejects each file as a whole. A
lenient load accepts every valid record and quarantines the rest. In both modes, staged rows keep
their `file_no` and `line_no`, and duplicate records and null IDs are not treated as errors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from songmart.operators.frames import digest, union_by_name
from songmart.operators.joins import lookup_join
from songmart.operators.ranking import first_per_group
from songmart.session import run_concurrently
from songmart.sources.csv_records import (
    FILE_KEY,
    HEADER_LINE,
    LINE_KEY,
    STANDARD_FORMAT,
    CsvFormat,
    find_malformed_records,
    parse_valid_records,
    is_data_record,
    is_valid_header,
    is_well_formed,
    parse_records,
)
from songmart.sources.schemas import FILE_KINDS, TABLES, SourceTable
from songmart.sources.shop import Shop
from songmart.sources.stage import read_stage
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch, resolve_output_folder
from songmart.storage.table import open_table

FILE_VERDICTS = "file_verdicts"
QUARANTINE = "quarantine"

# Tables that keep the latest record for each ID. All other tables keep the first.
_UPSERT_TABLES = ("albums", "employees")

# A build reads these tables several times, so they are deduplicated once and materialized.
_FREQUENTLY_READ_TABLES = ("invoices", "tracks")


def validate_files(
    lines: DataFrame, csv_format: CsvFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return each file's `status`: 'loaded' if its header and records are valid, else 'refused'."""
    is_valid = is_valid_header(csv_format) | (
        is_data_record() & is_well_formed(csv_format)
    )
    is_malformed = is_data_record() & ~col("is_right")
    has_valid_header = bool_or(~is_data_record() & col("is_right"))
    first_bad_line = least(
        when(~has_valid_header, HEADER_LINE), F.min(when(is_malformed, col("line_no")))
    )
    return (
        lines.filter(col("file_kind").isin(*FILE_KINDS))
        .withColumn("is_right", is_valid)
        .groupBy(*FILE_KEY)
        .agg(
            when(first_bad_line.isNull(), "loaded")
            .otherwise("refused")
            .alias("status"),
            count_if(is_data_record()).alias("record_count"),
            count_if(is_malformed).alias("bad_records"),
            first_bad_line.alias("first_bad_line"),
            bit_xor(xxhash64("line_no", "line_text")).alias("checksum"),
        )
    )


def load_valid_files(
    lines: DataFrame,
    file_statuses: DataFrame,
    staging: Release,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> None:
    """Run a strict load. Files are validated up front, so no row of a rejected file is written."""
    valid_lines = lookup_join(
        lines, file_statuses.filter("status = 'loaded'"), FILE_KEY, "left_semi"
    )
    _write_tables(staging, valid_lines, csv_format)


def load_valid_records(
    lines: DataFrame, staging_dir: str, csv_format: CsvFormat = STANDARD_FORMAT
) -> Release:
    """Run a lenient load, publishing the staging tables and the quarantine table together."""
    staging = Release.begin(lines.sparkSession, staging_dir)
    quarantine = staging.write(
        QUARANTINE, lambda: find_malformed_records(lines, csv_format)
    )
    with Scratch(staging.spark) as scratch:
        _write_tables(
            staging,
            exclude_quarantined(lines, quarantine, csv_format, scratch),
            csv_format,
        )
    return staging


def exclude_quarantined(
    lines: DataFrame, quarantine: DataFrame, csv_format: CsvFormat, scratch: Scratch
) -> DataFrame:
    """Filter out malformed records, revalidating only the files that have quarantined records."""
    invalid_files = scratch.keep(
        quarantine.select(*FILE_KEY, lit(True).alias("is_faulty")).distinct()
    )
    flagged_lines = lookup_join(lines, invalid_files, FILE_KEY, "left")
    return flagged_lines.filter(isnull("is_faulty") | is_well_formed(csv_format)).drop(
        "is_faulty"
    )


def build_file_report(staging: Release) -> DataFrame:
    """Return a strict load's per-file validation results, with `rows_loaded` counted in staging."""
    staged_rows = union_by_name(
        staging.read(table.name).select(lit(kind).alias("file_kind"), "file_no")
        for kind, table in FILE_KINDS.items()
    )
    loaded_counts = staged_rows.groupBy(*FILE_KEY).agg(count("*").alias("rows_loaded"))
    report = (
        staging.read(FILE_VERDICTS)
        .join(loaded_counts, list(FILE_KEY), "left")
        .fillna(0, "rows_loaded")
    )
    return report.select(
        *FILE_KEY,
        "status",
        "record_count",
        "bad_records",
        "rows_loaded",
        "first_bad_line"
    )


def get_staging_version(file_statuses: DataFrame, csv_format: CsvFormat) -> str:
    """Return a deterministic fingerprint of a strict load's accepted files and null token."""
    loaded_files = file_statuses.filter("status = 'loaded'")
    return digest(
        loaded_files.select(*FILE_KEY, "checksum", lit(csv_format.null_token))
    )


def deduplicate_records(records: DataFrame, table: SourceTable) -> DataFrame:
    """Keep one record per key: the latest for upsert tables, else the first. Drop null keys."""
    direction = desc if table.name in _UPSERT_TABLES else asc
    keyed_records = records.dropna(subset=table.key)
    return first_per_group(
        keyed_records, table.key, [direction(column) for column in LINE_KEY]
    )


def build_staged_shop(staging: Release, scratch: Scratch) -> Shop:
    """Return a `Shop` over the deduplicated staging tables, ready for the mart build."""

    def read_deduplicated(name: str) -> DataFrame:
        return deduplicate_records(staging.read(name), TABLES[name]).drop(*LINE_KEY)

    materialized = run_concurrently(
        staging.spark, scratch.keep, map(read_deduplicated, _FREQUENTLY_READ_TABLES)
    )
    cache = dict(zip(_FREQUENTLY_READ_TABLES, materialized))
    raw_lines = staging.read("invoice_lines")
    return Shop(
        staging.spark,
        lambda name: cache[name] if name in cache else read_deduplicated(name),
        raw_lines,
    )


def load_staging(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load or reject each staged CSV file as a whole, and return a per-file report."""
    with Scratch(spark) as scratch:
        lines = read_stage(spark, stage_dir, scratch)
        staging = Release.begin(spark, resolve_output_folder(spark, output_dir))
        file_statuses = staging.write(
            FILE_VERDICTS, lambda: validate_files(lines, csv_format)
        )
        load_valid_files(lines, file_statuses, staging, csv_format)
    return build_file_report(staging)


def load_with_quarantine(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load all valid staged CSV records; return the quarantined ones with location and reason."""
    with Scratch(spark) as scratch:
        lines = read_stage(spark, stage_dir, scratch)
        staging = load_valid_records(
            lines, resolve_output_folder(spark, output_dir), csv_format
        )
    return staging.read(QUARANTINE)


def load_customer_files(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Reload only the customer staging table from the valid records in the customer files."""
    return _load_staging_table(
        spark, stage_dir, output_dir, FILE_KINDS["customer"], csv_format
    )


def load_invoice_files(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    csv_format: CsvFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Reload only the invoice staging table from the valid records in the invoice files."""
    return _load_staging_table(
        spark, stage_dir, output_dir, FILE_KINDS["invoice"], csv_format
    )


def _write_tables(
    staging: Release, valid_lines: DataFrame, csv_format: CsvFormat
) -> None:
    def write_table(table: SourceTable) -> None:
        staging.write(table.name, lambda: parse_records(valid_lines, table, csv_format))

    run_concurrently(staging.spark, write_table, FILE_KINDS.values())
    staging.publish()


def _load_staging_table(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None,
    table: SourceTable,
    csv_format: CsvFormat,
) -> DataFrame:
    with Scratch(spark) as scratch:
        lines = read_stage(spark, stage_dir, scratch, [table.file_kind])
        records = parse_valid_records(lines, table, csv_format)
        return open_table(spark, output_dir, table.name).replace(records)
