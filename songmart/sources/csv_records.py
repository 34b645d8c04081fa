"""Strict parsing and validation of CSV lines against the source schemas.

Spark's CSV reader is too permissive: it accepts stray quotes, parses the amount `1,5` as 15, rounds
extra decimal places and does not check string lengths. It also does not report line numbers.
Lines are therefore read as text, then validated and split with column expressions.

All functions expect lines as `(file_kind, file_no, line_no, line_text)`. Lines are independent,
so a file of any size is validated in parallel, with one task per block.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, split, when

from songmart.sources import csv_patterns
from songmart.sources.schemas import FILE_KINDS, SourceTable

FILE_KEY = ("file_kind", "file_no")
LINE_KEY = ("file_no", "line_no")
HEADER_LINE = 1

# SQL templates to unquote `field`. Only strings can contain quotes or be empty without being null.
_UNQUOTED_TEXT = """CASE
    WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
    WHEN {field} != '' THEN {field} END"""
_UNQUOTED_VALUE = """CASE WHEN {field} != '' THEN replace({field}, '"') END"""


@dataclass(frozen=True)
class CsvFormat:
    """CSV options that vary between source systems.

    `null_token` is the string that represents null, quoted or not; None disables the token.
    If `check_header` is False, column names in the header are not validated.
    """

    null_token: str | None = "NULL"
    check_header: bool = True

    def __post_init__(self):
        if {",", '"'} & set(self.null_token or ""):
            raise ValueError(
                f"A null token holds no comma or quote: {self.null_token!r}"
            )

    @property
    def null_words(self) -> list[str]:
        """The unquoted and quoted forms of the null token."""
        return (
            [] if self.null_token is None else [self.null_token, f'"{self.null_token}"']
        )


STANDARD_FORMAT = CsvFormat()


def is_data_record() -> Column:
    """Check whether a line is a data record rather than the header."""
    return col("line_no") != HEADER_LINE


def is_valid_header(csv_format: CsvFormat = STANDARD_FORMAT) -> Column:
    """Check whether a line is a header with exactly the schema's comma-separated column names.

    If `check_header` is disabled, any non-empty first line is accepted.
    """
    if not csv_format.check_header:
        return ~is_data_record() & (col("line_text") != "")
    return ~is_data_record() & _matches(lambda table: rf"\A{','.join(table.columns)}\z")


def is_well_formed(csv_format: CsvFormat = STANDARD_FORMAT) -> Column:
    """Check whether a record passes all validation rules; null for an unknown file kind."""
    return _matches(
        lambda table: csv_patterns.well_formed_pattern(table, csv_format.null_token)
    )


def has_all_fields() -> Column:
    """Check whether a record has exactly one field per column, regardless of the values."""
    return _matches(csv_patterns.field_count)


def fields() -> Column:
    """Split a record with valid quoting into an array of raw fields, preserving quotes."""
    text = col("line_text")
    field_pattern = lit(f"({csv_patterns.ANY_FIELD}),")
    quote_aware_split = regexp_extract_all(concat(text, lit(",")), field_pattern, 1)
    return when(text.contains('"'), quote_aware_split).otherwise(split(text, ","))


def parse_valid_records(
    lines: DataFrame, table: SourceTable, csv_format: CsvFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse `table`'s records into typed rows. Malformed records are dropped, never repaired."""
    pattern = csv_patterns.well_formed_pattern(table, csv_format.null_token)
    is_valid = (col("file_kind") == table.file_kind) & col("line_text").rlike(pattern)
    return parse_records(lines.filter(is_valid), table, csv_format)


def parse_records(
    lines: DataFrame, table: SourceTable, csv_format: CsvFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse already validated lines into `file_no`, `line_no` and the typed columns of `table`."""
    unquote_exprs, cast_exprs = [], []
    for field in table.fields:
        template = _UNQUOTED_TEXT if field.is_text else _UNQUOTED_VALUE
        unquote_exprs.append(f"{template.format(field=field.name)} AS {field.name}")
        value_expr = f"CASE WHEN NOT {field.name} <=> null_token THEN {field.name} END"
        cast_exprs.append(
            f"try_cast({value_expr} AS {field.type.simpleString()}) AS {field.name}"
        )
    extract_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(table.columns)
    )
    return (
        lines.filter((col("file_kind") == table.file_kind) & is_data_record())
        .withColumn("fields", fields())
        .selectExpr(*LINE_KEY, *extract_exprs)
        .selectExpr(*LINE_KEY, *unquote_exprs)
        .withColumn("null_token", lit(csv_format.null_token))
        .selectExpr(*LINE_KEY, *cast_exprs)
    )


def find_malformed_records(
    lines: DataFrame, csv_format: CsvFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return malformed records with their file, line number, rejection `reason` and raw text.

    The reason is the first failed check, in the order 'quoting', 'field_count', 'type', 'length'.
    """
    reason = (
        when(~col("line_text").rlike(csv_patterns.quoting_pattern()), "quoting")
        .when(~has_all_fields(), "field_count")
        .when(
            ~_matches(
                lambda table: csv_patterns.typed_record_pattern(
                    table, csv_format.null_token
                )
            ),
            "type",
        )
        .otherwise("length")
    )
    malformed_lines = lines.filter(is_data_record() & ~is_well_formed(csv_format))
    return malformed_lines.select(
        *FILE_KEY, "line_no", reason.alias("reason"), "line_text"
    )


def _matches(build_pattern: Callable[[SourceTable], str]) -> Column:
    """Match each line against the pattern for its file kind, without evaluating the others."""
    kind = col("file_kind")
    text = col("line_text")
    is_match = when(kind.isNull(), None)
    for name, table in FILE_KINDS.items():
        is_match = is_match.when(kind == name, text.rlike(build_pattern(table)))
    return is_match
