"""Update a stored fact table incrementally by appending new sales or reloading individual years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month

from songmart.functions.calendar import is_in_years
from songmart.functions.money import line_amount, money_sum
from songmart.operators.changes import unseen_ids
from songmart.operators.numbering import deduplicate_and_number_rows
from songmart.plans.sales import (
    PRICING_COLUMNS,
    SALE_KEY,
    customer_invoices,
    deduplicated_sales,
    join_lines_to_invoices,
    with_track,
)
from songmart.sources.shop import Shop
from songmart.storage.table import Table
from songmart.storage.yearly import YearPartitionedTable


def append_new_sales(shop: Shop, fact_dir: str, load_no: int) -> DataFrame:
    """Append sales not yet in the fact table at `fact_dir` and return the full table.

    Previously loaded invoice lines are filtered out before the other joins. `sales_id` continues
    without gaps, and existing rows never change. The load is a single atomic, idempotent write:
    an interrupted run adds nothing, and neither does repeating a successful one.
    """
    fact = Table(shop.spark, fact_dir)
    lines = shop.lines()
    if fact.exists():
        lines = unseen_ids(lines, fact.read(), "invoice_line_id")
    invoiced_lines = join_lines_to_invoices(
        with_track(lines, shop), shop, customer_invoices(shop, "customer_id")
    )
    new_sales = invoiced_lines.select(
        *SALE_KEY, *PRICING_COLUMNS, "customer_id", "track_id"
    )
    first_id = fact.next_number("sales_id")
    numbered_sales = deduplicate_and_number_rows(
        new_sales, SALE_KEY, "sales_id", shop.line_cuts, first_id
    )
    fact.append(
        numbered_sales.select(
            "sales_id",
            "invoice_line_id",
            lit(load_no).alias("load_no"),
            "customer_id",
            "track_id",
            line_amount().alias("total"),
        )
    )
    return fact.read()


def load_years(
    shop: Shop, fact_dir: str, load_no: int, years: range | None = None
) -> DataFrame:
    """Rebuild `years` (default: all) of the fact table at `fact_dir` and return the full table.

    The date range is pushed down to the invoice scan, and the resulting invoice ID range to the
    invoice line scan. Partitions for other years are left untouched.
    """
    if years is not None:
        invoices = shop.table("invoices").filter(is_in_years("invoice_date", years))
        min_id, max_id = invoices.agg(F.min("invoice_id"), F.max("invoice_id")).first()
        lines = shop.table("invoice_lines").filter(
            col("invoice_id").between(min_id, max_id)
        )
        shop = shop.with_tables(invoices=invoices, invoice_lines=lines)
    sales = deduplicated_sales(
        shop, "invoice_date", "year", "customer_id", "track_id", *PRICING_COLUMNS
    )
    fact = YearPartitionedTable(shop.spark, fact_dir)
    fact.replace(sales.withColumn("load_no", lit(load_no)), years)
    return fact.read()


def monthly_load_totals(fact: DataFrame) -> DataFrame:
    """Aggregate a fact table written by `load_years` by year, month and load number."""
    return fact.groupBy("year", month("invoice_date").alias("month"), "load_no").agg(
        count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        money_sum(line_amount()).alias("revenue"),
    )
