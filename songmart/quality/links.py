"""Referential integrity checks, and the invoice lines dropped from the fact table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from songmart.functions.bitmaps import count_distinct_in_bucket, bitmap_bucket
from songmart.functions.money import line_amount
from songmart.functions.text import extract_street
from songmart.operators.frames import create_literal_df, union_by_name
from songmart.operators.joins import lookup_join
from songmart.plans.sales import join_lines_to_invoices
from songmart.sources.schemas import TABLES
from songmart.sources.shop import Shop
from songmart.storage.table import open_table


class ForeignKey(NamedTuple):
    """A foreign key column that references the `target` table."""

    table: str
    column: str
    target: str


# The fact table joins an invoice's billing address to the street of an employee's address.
ADDRESS_FOREIGN_KEY = ForeignKey("invoices", "billing_address", "employees")

FOREIGN_KEYS = (
    ForeignKey("albums", "artist_id", "artists"),
    ForeignKey("tracks", "album_id", "albums"),
    ForeignKey("tracks", "genre_id", "genres"),
    ForeignKey("shop_customers", "support_rep_id", "employees"),
    ForeignKey("employees", "reports_to", "employees"),
    ForeignKey("invoices", "customer_id", "shop_customers"),
    ForeignKey("invoice_lines", "invoice_id", "invoices"),
    ForeignKey("invoice_lines", "track_id", "tracks"),
    ForeignKey("playlist_tracks", "playlist_id", "playlists"),
    ForeignKey("playlist_tracks", "track_id", "tracks"),
    ADDRESS_FOREIGN_KEY,
)


def fk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, matched and orphaned rows for each foreign key in the staging tables.

    Referencing and referenced values of all foreign keys are unioned and aggregated together,
    which avoids a join that a hot key could skew.
    """
    shop = Shop.open(spark, data_dir)
    key_dfs = (
        _foreign_key_values(shop, fk).withColumn("link_no", lit(i))
        for i, fk in enumerate(FOREIGN_KEYS)
    )
    ref_count = col("uses")
    has_key = col("id").isNotNull() | col("text").isNotNull()
    coverage = (
        union_by_name(key_dfs)
        .groupBy("link_no", "id", "text")
        .agg(F.sum("uses").alias("uses"), bool_or(ref_count.isNull()).alias("exists"))
        .groupBy("link_no")
        .agg(
            F.sum(ref_count).alias("row_count"),
            F.sum(when(~has_key, ref_count)).alias("null_keys"),
            F.sum(when(has_key & col("exists"), ref_count)).alias("matched"),
            F.sum(when(has_key & ~col("exists"), ref_count)).alias("orphans"),
        )
    )
    fk_names = enumerate(f"{fk.table}.{fk.column}" for fk in FOREIGN_KEYS)
    declared_fks = create_literal_df(spark, fk_names, "link_no int, link string")
    return declared_fks.join(coverage, "link_no", "left").drop("link_no").fillna(0)


def _foreign_key_values(shop: Shop, fk: ForeignKey) -> DataFrame:
    """Return the values on both sides of a foreign key, in an `id` or `text` column.

    `uses` is the distinct row count for a referencing value, and null for a target table's key.
    """
    table = TABLES[fk.table]
    target = TABLES[fk.target]
    row_id = next(column for column in table.key if column != fk.column)
    if fk == ADDRESS_FOREIGN_KEY:
        key_alias = "text"
        target_key = extract_street("address")
    else:
        key_alias, target_key = "id", col(target.key[0])
    ref_counts = (
        shop.table(table.name)
        .groupBy(col(fk.column).alias(key_alias), bitmap_bucket(row_id))
        .agg(count_distinct_in_bucket(row_id).alias("uses"))
    )
    return union_by_name(
        [
            ref_counts.select(key_alias, "uses"),
            shop.table(target.name).select(target_key.alias(key_alias)),
        ]
    )


def dropped_lines(shop: Shop) -> DataFrame:
    """Return the invoice lines excluded from sales, each with the first applicable `reason`."""

    def build_flagged_lookup(table: str, flag_column: str, *columns: str) -> DataFrame:
        return shop.unique(table, *columns).withColumn(flag_column, lit(True))

    invoices = lookup_join(
        build_flagged_lookup("invoices", "has_invoice", "customer_id"),
        build_flagged_lookup("shop_customers", "has_customer"),
        "customer_id",
        "left",
    )
    lines = lookup_join(
        shop.lines(), build_flagged_lookup("tracks", "has_track"), "track_id", "left"
    )
    reason = (
        when(col("has_invoice").isNull(), "no_invoice")
        .when(col("has_customer").isNull(), "no_customer")
        .when(col("has_track").isNull(), "no_track")
    )
    return (
        join_lines_to_invoices(lines, shop, invoices, "left")
        .select(
            "invoice_line_id",
            "invoice_id",
            "track_id",
            reason.alias("reason"),
            line_amount().alias("amount"),
        )
        .filter(col("reason").isNotNull())
        .distinct()
    )


def fact_dropped_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the invoice lines dropped from the fact table, with their reason and amount."""
    quarantine = open_table(spark, output_dir, "dropped_lines")
    return quarantine.replace(dropped_lines(Shop.open(spark, data_dir)))
