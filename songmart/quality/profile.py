"""Column-level profiling of the staging tables and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampNTZType

from songmart.functions.bitmaps import bitmap_bit_mask, bitmap_bucket
from songmart.operators.frames import create_literal_df, union_by_name
from songmart.sources.csv_records import (
    STANDARD_FORMAT,
    CsvFormat,
    fields,
    has_all_fields,
    is_data_record,
)
from songmart.sources.schemas import EXPORTED_TABLES, FILE_KINDS, SourceTable
from songmart.sources.shop import Shop
from songmart.sources.stage import read_stage
from songmart.storage.scratch import Scratch

# SQL templates that encode non-string values as integers while preserving distinctness.
_NUMERIC_EXPRESSIONS = {
    LongType: "{}",
    IntegerType: "{}",
    DecimalType: "{} * 100",
    TimestampNTZType: "CAST({} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) * 1000000",
}


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and exact distinct values per staging column, including duplicate rows.

    The tables are unpivoted to one narrow row per cell, so all columns share a single shuffle.
    Using `count_distinct` on each column would instead replicate the whole row once per column.
    """
    shop = Shop.open(spark, data_dir)
    columns = [
        (table.name, name) for table in EXPORTED_TABLES for name in table.columns
    ]
    declared_columns = create_literal_df(
        spark,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    unpivoted = union_by_name(
        _unpivot_columns(
            shop.table(table.name), table, columns.index((table.name, table.columns[0]))
        )
        for table in EXPORTED_TABLES
    )
    distinct_count = when(col("text").isNotNull(), 1).otherwise(bit_count("bits"))
    profile = (
        unpivoted.groupBy("column_no", "text", bitmap_bucket("number"))
        .agg(count("*").alias("cells"), bit_or(bitmap_bit_mask("number")).alias("bits"))
        .groupBy("column_no")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(when(distinct_count.isNull(), col("cells"))).alias("null_count"),
            F.sum(distinct_count).alias("distinct_count"),
        )
    )
    return (
        declared_columns.join(profile, "column_no", "left").drop("column_no").fillna(0)
    )


def text_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staging text column's maximum length and count values over its declared limit."""
    shop = Shop.open(spark, data_dir)

    def compute_length_stats(table: SourceTable) -> DataFrame:
        column_stats = (
            struct(
                lit(table.name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(field.max_length).alias("declared_length"),
                F.max(length(field.name)).alias("longest"),
                count_if(length(field.name) > field.max_length).alias("too_long"),
            )
            for field in table.text_fields
        )
        return shop.table(table.name).select(inline(array(*column_stats)))

    return union_by_name(
        compute_length_stats(table) for table in EXPORTED_TABLES if table.text_fields
    )


def null_token_report(
    spark: SparkSession, stage_dir: str, csv_format: CsvFormat = STANDARD_FORMAT
) -> DataFrame:
    """Report how missing values are represented in each column of the CSV files.

    `null_words` counts the tokens that would load as text if no null token were configured. Only
    records with the expected number of fields are included; types and lengths are not validated.
    """
    declared_columns = create_literal_df(
        spark,
        [
            (kind, *column)
            for kind, table in FILE_KINDS.items()
            for column in enumerate(table.columns)
        ],
        "file_kind string, column_no int, column_name string",
    )
    field = col("field")
    null_tokens = csv_format.null_words
    token_counts = (
        read_stage(spark, stage_dir, Scratch(spark))
        .filter(is_data_record() & has_all_fields())
        .select("file_kind", posexplode(fields()).alias("column_no", "field"))
        .groupBy("file_kind", "column_no")
        .agg(
            count_if(field.isin(null_tokens)).alias("null_words"),
            count_if(field == "").alias("bare_empty"),
            count_if(field == '""').alias("quoted_empty"),
            count_if(~field.isin(*null_tokens, "", '""')).alias("other_values"),
        )
    )
    return (
        declared_columns.join(token_counts, ["file_kind", "column_no"], "left")
        .drop("column_no")
        .fillna(0)
    )


def _unpivot_columns(
    df: DataFrame, table: SourceTable, first_column_no: int
) -> DataFrame:
    """Unpivot to one row per cell, with its `column_no` and its value in `number` or `text`."""
    struct_exprs = []
    for column_no, field in enumerate(table.fields, first_column_no):
        template = _NUMERIC_EXPRESSIONS.get(type(field.type))
        number, text = (
            (template.format(field.name), "NULL") if template else ("NULL", field.name)
        )
        struct_exprs.append(
            f"struct({column_no} AS column_no, bigint({number}) AS number, string({text}) AS text)"
        )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
