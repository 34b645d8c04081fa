"""Reproduce the legacy fact table's join fan-out using weights instead of duplicate rows.

The legacy load joined the source tables without deduplicating them, and matched each invoice to
every invoice with the same date and every invoice with the same time of day. Each line was stored
many times, so the dashboards built on it show inflated figures. Reconciling with those figures
requires the same fan-out, but materializing it would produce trillions of rows. Instead, each
source line gets a `copies` weight: the product of the match counts of the legacy joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    unix_date,
    when,
    year,
)

from songmart.functions.calendar import day_of, second_of_day
from songmart.functions.money import LARGE_COUNT_TYPE
from songmart.functions.text import extract_street
from songmart.operators.joins import lookup_join
from songmart.operators.salting import balanced_counts
from songmart.plans.sales import (
    MEASURES,
    join_lines_to_tracks,
    measures,
    track_totals,
    join_invoices_to_customers,
    join_lines_to_invoices,
    with_known_genre,
)
from songmart.plans.star import LiveStar, Star
from songmart.sources.shop import Shop

_INVOICE_COLUMNS = ("customer_id", "employee_id", "year")


class LegacyWeightedStar(LiveStar):
    """A star schema that weights each sale by its row count in the legacy fact table."""

    def facts(self, *columns: str) -> DataFrame:
        track_columns = ["genre_id"] if "genre_id" in columns else []
        lines = join_lines_to_tracks(self.shop, self._track_rows(*track_columns))
        line_weight = col("stored_rows") * col("track_rows").cast(LARGE_COUNT_TYPE)
        return self._billed(with_known_genre(lines, self.shop), line_weight, *columns)

    def measures(self) -> list[Column]:
        return measures(weight=col("copies"))

    def totals(self, *grain: str) -> DataFrame:
        if grain != ("track_id",):
            return self.facts(*grain).groupBy(*grain).agg(*self.measures())
        lines = self._billed(self.shop.lines(), col("stored_rows"))
        totals = track_totals(lines, self.shop, self.measures())
        return totals.join(self._track_rows(), "track_id").select(
            *grain, *((col(name) * col("track_rows")).alias(name) for name in MEASURES)
        )

    def sold_tracks(self, *columns: str) -> DataFrame:
        return Star.sold_tracks(self, *columns)

    def _billed(
        self, lines: DataFrame, line_weight: Column, *columns: str
    ) -> DataFrame:
        """Inner join lines to invoices and add `copies`, the invoice weight times `line_weight`."""
        invoice_columns = [column for column in columns if column in _INVOICE_COLUMNS]
        joined = join_lines_to_invoices(
            lines, self.shop, _weighted_invoices(self.shop, *invoice_columns)
        )
        return joined.withColumn("copies", col("invoice_copies") * line_weight)

    def _track_rows(self, *columns: str) -> DataFrame:
        tracks = self.shop.table("tracks").select("track_id", *columns)
        counts = balanced_counts(tracks, ["track_id"], self.shop.track_partitions)
        return counts.withColumnRenamed("count", "track_rows")


def _weighted_invoices(shop: Shop, *columns: str) -> DataFrame:
    """Return unique invoices with a matching customer and their fan-out (`invoice_copies`)."""
    raw_invoices = shop.table("invoices").select(
        "invoice_id",
        "customer_id",
        col("billing_address").alias("street"),
        year("invoice_date").alias("year"),
        # Encode dates as even keys and times of day as odd keys so one aggregation counts both.
        (2 * unix_date(day_of("invoice_date"))).alias("day"),
        (2 * second_of_day("invoice_date") + 1).alias("clock"),
    )
    calendar_keys = raw_invoices.select(explode(array("day", "clock")).alias("moment"))
    # Safe to broadcast: one row per date plus at most 86,400 times of day.
    calendar_counts = broadcast(_count_rows(calendar_keys, "rows", "moment"))
    employees = shop.table("employees").withColumn("street", extract_street("address"))
    customers = shop.table("shop_customers").select("customer_id", "support_rep_id")

    customer_counts = balanced_counts(
        customers, ["customer_id"], shop.customer_partitions
    )
    invoices = join_invoices_to_customers(
        raw_invoices,
        shop,
        customer_counts.toDF("customer_id", "employee_id", "customer_rows"),
    )
    weight = col("invoice_rows").cast(LARGE_COUNT_TYPE) * col("customer_rows")
    counts_by_join_key = {
        "employee_id": _count_rows(employees, "employee_id_rows", "employee_id"),
        "street": _count_rows(employees, "street_rows", "street"),
        "day": calendar_counts.toDF("day", "day_rows"),
        "clock": calendar_counts.toDF("clock", "clock_rows"),
    }
    for key, match_counts in counts_by_join_key.items():
        invoices = lookup_join(invoices, match_counts, key, "left")
        weight *= coalesce(f"{key}_rows", lit(1))

    matched_employee_id = when(col("employee_id_rows").isNotNull(), col("employee_id"))
    invoices = invoices.withColumn("employee_id", matched_employee_id)
    return invoices.select("invoice_id", *columns, weight.alias("invoice_copies"))


def _count_rows(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(count_col))
