"""Repair a mart whose source is unavailable, so that joins no longer duplicate or drop sales.

Keys are not reassigned and values are not recomputed. Only exact duplicates are discarded; any
other data removed from the mart is preserved in separate tables.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from songmart.operators.frames import union_by_name
from songmart.operators.joins import lookup_join
from songmart.operators.ranking import first_per_group
from songmart.plans.dimensions import DIMENSION_KEYS
from songmart.quality.audit import FACT_DIMENSIONS
from songmart.session import run_concurrently
from songmart.sources.stored_mart import read_dump
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch, resolve_output_folder

QUARANTINED_SALES = "quarantined_sales"
ORPHANED_SALES = "unlinked_sales"

# Nullable foreign keys of the fact table.
_OPTIONAL_KEYS = ("date_id", "time_id", "employee_id", "address_id")


def repair_tables(
    spark: SparkSession, damaged: Mapping[str, DataFrame], mart_dir: str
) -> Release:
    """Publish the eleven `damaged` tables to `mart_dir` with unique keys and valid foreign keys.

    When distinct dimension rows share a key, the one with the fewest nulls is kept and the rest
    go to `set_aside_<dimension>`. A sale goes to `quarantined_sales` if its ID conflicts with
    another sale's, or if it has no matching customer or track. Other unmatched foreign keys are
    set to null, and their original values are recorded in `unlinked_sales`. A valid mart is left
    unchanged.
    """
    repaired = Release.begin(spark, mart_dir)
    run_concurrently(
        spark, partial(_repair_dimension, repaired, damaged), DIMENSION_KEYS
    )
    columns = damaged["fact_sales"].columns
    with Scratch(spark) as scratch:
        validated = scratch.keep(_validate_sales(damaged["fact_sales"], repaired))
        is_retained = col("outcome").isin("kept", "unlinked")
        orphaned = validated.filter("outcome = 'unlinked'")
        repaired_keys = {
            key: when(_has_dimension_match(key), col(key)) for key in _OPTIONAL_KEYS
        }
        outputs = {
            "fact_sales": validated.filter(is_retained)
            .withColumns(repaired_keys)
            .select(*columns),
            QUARANTINED_SALES: validated.filter(~is_retained).select(
                *columns, "outcome"
            ),
            ORPHANED_SALES: orphaned.select("sales_id", *_OPTIONAL_KEYS),
        }
        run_concurrently(
            spark, lambda name: repaired.write(name, lambda: outputs[name]), outputs
        )
    repaired.publish()
    return repaired


def mart_repair(
    spark: SparkSession, dump_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a mart dump into `output_dir` and return each distinct sale with its `outcome`.

    The outcome is 'key_conflict', 'no_customer' or 'no_track' for quarantined sales, and 'unlinked'
    or 'kept' for retained sales. The dump is not modified.
    """
    repaired = repair_tables(
        spark, read_dump(spark, dump_dir), resolve_output_folder(spark, output_dir)
    )
    orphaned = repaired.read(ORPHANED_SALES).select(
        "sales_id", lit("unlinked").alias("outcome")
    )
    retained = repaired.read("fact_sales").join(orphaned, "sales_id", "left")
    return union_by_name(
        [retained.fillna("kept", "outcome"), repaired.read(QUARANTINED_SALES)]
    )


def _repair_dimension(
    repaired: Release, damaged: Mapping[str, DataFrame], name: str
) -> None:
    dimension = damaged[name]
    key, *value_cols = dimension.columns
    null_count = sum(isnull(column).cast("int") for column in value_cols)
    deduplicated = repaired.write(
        name, lambda: first_per_group(dimension, [key], [null_count, *value_cols])
    )
    repaired.write(f"set_aside_{name}", lambda: dimension.subtract(deduplicated))


def _validate_sales(fact: DataFrame, repaired: Release) -> DataFrame:
    """Return each distinct sale with its `outcome` and a match flag for each foreign key."""
    sales = fact.distinct()
    id_counts = sales.groupBy("sales_id").agg(count("*").alias("versions"))
    sales = lookup_join(sales, id_counts.filter("versions > 1"), "sales_id", "left")
    for name in FACT_DIMENSIONS:
        key = DIMENSION_KEYS[name]
        valid_keys = repaired.read(name).select(
            col(key).alias("probe"), lit(True).alias("found")
        )
        # Most sales have no address, so replace null join keys with `sales_id` to avoid skew.
        keyed_sales = sales.withColumn("probe", coalesce(key, "sales_id"))
        joined = lookup_join(keyed_sales, valid_keys, "probe", "left")
        has_match = isnotnull(key) & isnotnull("found")
        sales = joined.withColumn(f"has_{key}", has_match).drop("probe", "found")
    is_orphaned = reduce(
        or_, (isnotnull(key) & ~_has_dimension_match(key) for key in _OPTIONAL_KEYS)
    )
    outcome = (
        when(isnotnull("versions"), "key_conflict")
        .when(~_has_dimension_match("customer_id"), "no_customer")
        .when(~_has_dimension_match("track_id"), "no_track")
        .when(is_orphaned, "unlinked")
        .otherwise("kept")
    )
    return sales.withColumn("outcome", outcome)


def _has_dimension_match(key: str) -> Column:
    return col(f"has_{key}")
