"""The additive sales fact table: one row per sale, with foreign keys to the dimensions."""

from collections.abc import Callable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from songmart.functions.money import line_amount
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import deduplicate_and_number_rows
from songmart.plans.dimensions import TIME_PARTS, time_columns
from songmart.plans.sales import (
    PRICING_COLUMNS,
    SALE_KEY,
    join_lines_to_tracks,
    customer_invoices,
    join_lines_to_invoices,
)
from songmart.session import run_concurrently
from songmart.sources.shop import Shop
from songmart.sources.stored_mart import MART_COLUMNS

# Dimensions whose surrogate keys are looked up when building the fact table.
SURROGATE_KEY_DIMENSIONS = ("dim_date", "dim_time", "dim_addresses")

_INVOICE_KEYS = ("date_id", "time_id", "customer_id", "employee_id", "address_id")

# Input columns required to build a fact row.
SALE_COLUMNS = (*SALE_KEY, *PRICING_COLUMNS, *_INVOICE_KEYS, "track_id")


def build_fact_sales(
    shop: Shop, materialize_dimension: Callable[[str], DataFrame]
) -> DataFrame:
    """Build the sales fact table, assigning `sales_id` sequentially by invoice and line.

    Dimension keys are resolved on the invoices before joining the much larger lines table.
    Each lookup matches at most one row, so there is no join fan-out.

    `materialize_dimension` stores one of the `SURROGATE_KEY_DIMENSIONS`. The invoice lines are
    sampled concurrently.
    """
    tasks = [partial(materialize_dimension, name) for name in SURROGATE_KEY_DIMENSIONS]
    tasks += [lambda: shop.line_cuts, lambda: shop.hot_invoices]
    *dimensions, boundaries, _ = run_concurrently(shop.spark, call, tasks)
    invoices = _resolve_invoice_keys(shop, *dimensions)
    sales = join_lines_to_invoices(
        join_lines_to_tracks(shop, shop.unique("tracks")), shop, invoices
    )
    numbered = assign_sales_ids(sales.select(*SALE_COLUMNS), SALE_KEY, boundaries)
    return numbered.select(*MART_COLUMNS["fact_sales"])


def assign_sales_ids(
    sales: DataFrame,
    order_by: Sequence[str],
    boundaries: Sequence[Row],
    start_id: int = 1,
) -> DataFrame:
    """Deduplicate `sales` and add `sales_id` and `total`; see `deduplicate_and_number_rows`."""
    numbered = deduplicate_and_number_rows(
        sales, order_by, "sales_id", boundaries, start_id
    )
    return numbered.withColumn("total", line_amount())


def with_calendar_keys(
    invoices: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Add `date_id` and `time_id` for each `invoice_date`; both are null if the date is null."""
    date_keys = dim_date.select(col("date").alias("purchase_date"), "date_id")
    with_time_parts = invoices.select("*", *time_columns("invoice_date"))
    with_date_id = lookup_join(with_time_parts, date_keys, "purchase_date", "left")
    return lookup_join(
        with_date_id, dim_time.select(*TIME_PARTS, "time_id"), TIME_PARTS, "left"
    )


def _resolve_invoice_keys(
    shop: Shop, dim_date: DataFrame, dim_time: DataFrame, dim_addresses: DataFrame
) -> DataFrame:
    """Return one row per invoice with its dimension keys."""
    address_keys = dim_addresses.groupBy(col("street").alias("billing_address")).agg(
        F.min("address_id").alias("address_id")
    )
    invoices = customer_invoices(
        shop, "customer_id", "employee_id", "invoice_date", "billing_address"
    )
    invoices = lookup_join(invoices, address_keys, "billing_address", "left")
    return with_calendar_keys(invoices, dim_date, dim_time).select(
        "invoice_id", *_INVOICE_KEYS
    )
