"""Detect duplicate ids in the staging tables, distinguishing exact duplicates from conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from songmart.operators.frames import create_literal_df, union_by_name
from songmart.sources.schemas import EXPORTED_TABLES, SourceTable
from songmart.sources.shop import Shop


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting ids in each staging table that has an id column.

    All other jobs assume that rows sharing an id are exact duplicates. An export with any
    `conflicting_ids` violates that assumption and should not be loaded. Rows are compared by a
    64-bit hash, so ids and hashes are shuffled instead of full rows.
    """
    shop = Shop.open(spark, data_dir)
    tables = dict(enumerate(table for table in EXPORTED_TABLES if table.has_id))
    table_names = create_literal_df(
        spark, ((i, t.name) for i, t in tables.items()), "no int, table_name string"
    )
    metrics = (
        union_by_name(
            _hash_rows(shop, table).withColumn("no", lit(i))
            for i, table in tables.items()
        )
        .groupBy("no", "id")
        .agg(
            count("*").alias("rows"), (F.min("hash") != F.max("hash")).alias("disagree")
        )
        .groupBy("no")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("id_count"),
            count_if(col("rows") > 1).alias("repeated_ids"),
            count_if("disagree").alias("conflicting_ids"),
            F.max("rows").alias("most_rows_of_an_id"),
        )
    )
    return table_names.join(metrics, "no", "left").drop("no").fillna(0)


def _hash_rows(shop: Shop, table: SourceTable) -> DataFrame:
    """Return each row's id and hash. Null flags are hashed too because `xxhash64` skips nulls."""
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in table.columns)
    return shop.table(table.name).selectExpr(
        f"{table.key[0]} AS id", f"xxhash64({hash_inputs}) AS hash"
    )
