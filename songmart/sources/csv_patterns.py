"""Regular expressions for validating CSV records, generated from a table's schema.

A single match validates a whole line without splitting it or parsing any values. The patterns never
backtrack into earlier fields, so matching takes linear time even on long or malformed lines.
"""

import re
from collections.abc import Iterable

from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampNTZType

from songmart.sources.schemas import Field, SourceTable

# A field is either fully quoted, with embedded quotes escaped by doubling, or unquoted.
ANY_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'

_MONEY = r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?"

# Dates follow the proleptic Gregorian calendar, starting at year 0001.
_DAY_OF_ANY_YEAR = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_LEAP_YEAR = r"[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP = rf"(?!0000)(?:[0-9]{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29) {_TIME_OF_DAY}"


def quoting_pattern() -> str:
    """Return a regex matching any number of comma-separated fields with valid quoting."""
    return rf"\A(?>{ANY_FIELD})(?:,(?>{ANY_FIELD}))*+\z"


def field_count(table: SourceTable) -> str:
    """Return a regex matching exactly one field per column."""
    return _record_pattern(ANY_FIELD for _ in table.fields)


def typed_record_pattern(table: SourceTable, null_token: str | None) -> str:
    """Return a regex matching one field per column, each null or valid for its data type."""
    return _record_pattern(
        _nullable_pattern(_field_type_pattern(field), null_token)
        for field in table.fields
    )


def well_formed_pattern(table: SourceTable, null_token: str | None) -> str:
    """Return a regex like `typed_record_pattern` that also enforces maximum string lengths."""
    patterns = (
        _bounded_text_pattern(f.max_length) if f.max_length else _field_type_pattern(f)
        for f in table.fields
    )
    return _record_pattern(
        _nullable_pattern(pattern, null_token) for pattern in patterns
    )


def _record_pattern(field_patterns: Iterable[str]) -> str:
    return (
        r"\A"
        + ",".join(rf"(?>(?:{pattern})(?=,|\z))" for pattern in field_patterns)
        + r"\z"
    )


def _nullable_pattern(pattern: str, null_token: str | None) -> str:
    null_patterns = (
        []
        if null_token is None
        else [_optionally_quoted_pattern(re.escape(null_token))]
    )
    return "|".join([pattern, *null_patterns, ""])


def _field_type_pattern(field: Field) -> str:
    type_patterns = {
        LongType: _integer_pattern(64),
        IntegerType: _integer_pattern(32),
        DecimalType: _MONEY,
        TimestampNTZType: _TIMESTAMP,
    }
    return (
        ANY_FIELD
        if field.is_text
        else _optionally_quoted_pattern(type_patterns[type(field.type)])
    )


def _bounded_text_pattern(max_length: int) -> str:
    return rf'"(?:[^"]|""){{0,{max_length}}}+"|[^,"]{{0,{max_length}}}+'


def _optionally_quoted_pattern(pattern: str) -> str:
    return f'(?:{pattern})|"(?:{pattern})"'


def _integer_pattern(bits: int) -> str:
    return f"{_digit_range_pattern(2 ** (bits - 1) - 1)}|-{_digit_range_pattern(2 ** (bits - 1))}"


def _digit_range_pattern(limit: int) -> str:
    """Return a regex matching the integers from 0 to `limit`, inclusive.

    A value below `limit` either has fewer digits or shares a prefix followed by a lower digit.
    """
    digits = str(limit)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}+"
    same_length_patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"
