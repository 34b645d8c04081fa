"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of matches of `pattern` in `text` as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def word_count() -> Column:
    """Count the words in the `text` column, returning 0 for null."""
    return count_matches(text_or_empty(), WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating the expensive expression `value` only once.

    An expression inlined in an array lambda would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add the operator's working `columns`.

    This prevents name collisions between the caller's columns and the operator's.
    """
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `wrap_rows` and append `result_cols`, replacing input columns of the same name."""
    passthrough_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def total(values: Column, zero: Column) -> Column:
    """Sum an array column, using the type of `zero` for the result."""
    return aggregate(values, zero, lambda acc, x: acc + x)
