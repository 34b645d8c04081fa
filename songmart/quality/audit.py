"""Key uniqueness and referential integrity checks for a stored mart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)

from songmart.operators.frames import create_literal_df, union_by_name
from songmart.plans.dimensions import DIMENSION_KEYS
from songmart.sources.stored_mart import read_dump
from songmart.storage.release import Release

# Dimensions referenced by the fact table's foreign keys.
FACT_DIMENSIONS = (
    "dim_date",
    "dim_time",
    "dim_customers",
    "dim_employees",
    "dim_addresses",
    "dim_tracks",
)


def mart_key_audit(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Check every foreign key against its dimension in a single pass over the stored fact table.

    A valid mart has no `repeated_keys`, which would cause join fan-out, and no `orphaned_sales`,
    which an inner join would drop. `unused_rows` and `sales_without_key` are informational.
    """
    return _audit_table(spark, Release.latest(spark, mart_dir).read)


def dump_key_audit(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Run the `mart_key_audit` checks on a mart dump to determine whether it needs repair."""
    return _audit_table(spark, read_dump(spark, dump_dir).get)


def _audit_table(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    key_columns = [DIMENSION_KEYS[name] for name in FACT_DIMENSIONS]
    fact_keys = read_table("fact_sales").select(
        posexplode(array(*key_columns)).alias("no", "key"), lit(True).alias("is_sale")
    )
    dimension_keys = (
        read_table(name).select(lit(i).alias("no"), col(key_columns[i]).alias("key"))
        for i, name in enumerate(FACT_DIMENSIONS)
    )
    dim_count = col("rows")
    sale_count = col("sales")
    has_key = col("key").isNotNull()
    metrics = (
        union_by_name([fact_keys, *dimension_keys])
        .groupBy("no", "key")
        .agg(count("is_sale").alias("sales"), count_if(isnull("is_sale")).alias("rows"))
        .groupBy("no")
        .agg(
            F.sum(dim_count).alias("row_count"),
            F.sum(when(sale_count == 0, dim_count)).alias("unused_rows"),
            count_if(dim_count > 1).alias("repeated_keys"),
            F.sum(when(~has_key, sale_count)).alias("sales_without_key"),
            F.sum(when(has_key & (dim_count == 0), sale_count)).alias("orphaned_sales"),
        )
    )
    dimension_names = create_literal_df(
        spark, enumerate(FACT_DIMENSIONS), "no int, dimension string"
    )
    return dimension_names.join(metrics, "no", "left").drop("no").fillna(0)
