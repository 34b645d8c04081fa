"""Dense monthly time series for trends and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from songmart.functions.calendar import is_in_years
from songmart.plans.sales import sales_totals
from songmart.sources.shop import Shop


def monthly_genre_totals(shop: Shop, years: range) -> DataFrame:
    """Return measures for every `genre_id` and `month_no` in `years`, null where nothing sold."""
    months = sequence(lit(years.start * 12), lit(years.stop * 12 - 1))
    month_spine = shop.unique("genres").withColumn("month_no", explode(months))
    filtered_shop = shop.with_invoices_where(is_in_years("invoice_date", years))
    totals = sales_totals(filtered_shop, "genre_id", "month_no")
    return month_spine.join(totals, ["genre_id", "month_no"], "left")
