"""Reconciliation of invoice totals against their line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from songmart.functions.money import MONEY_TYPE, zero_if_null
from songmart.plans.sales import measures, join_lines_to_invoices, deduplicate_lines
from songmart.sources.shop import Shop


def invoice_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices whose recorded total is null or differs from the sum of their lines.

    Lines are included even if their track or customer does not exist.
    """
    shop = Shop.open(spark, data_dir)
    invoices = shop.unique("invoices", "total")
    lines = deduplicate_lines(join_lines_to_invoices(shop.lines(), shop, invoices))
    line_aggregates = lines.groupBy("invoice_id").agg(*measures())
    recorded_total = col("total")
    lines_total = zero_if_null("revenue")
    return (
        invoices.join(line_aggregates, "invoice_id", "left")
        .filter(~recorded_total.eqNullSafe(lines_total))
        .select(
            "invoice_id",
            recorded_total.alias("recorded_total"),
            coalesce("sale_count", lit(0)).alias("line_count"),
            lines_total.alias("lines_total"),
            (recorded_total - lines_total).cast(MONEY_TYPE).alias("difference"),
        )
    )
