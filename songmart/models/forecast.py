"""Forecast next year's monthly sales by genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, regr_slope, when

from songmart.functions.calendar import month_start
from songmart.periods import REPORT_YEARS
from songmart.plans.months import monthly_genre_totals
from songmart.sources.shop import Shop

# Growth slows over time, so only this fraction of past annual growth is projected forward.
TREND_DAMPING = 0.5


def genre_sales_forecast(
    spark: SparkSession, data_dir: str, years: range = REPORT_YEARS
) -> DataFrame:
    """Forecast the last of `years` from the earlier ones, with `actual` sales for comparison.

    A genre's annual forecast is its previous year's sales plus a damped trend. It is allocated to
    months by shop-wide seasonality, which is far less noisy than per-genre seasonality. The window
    functions run over one row per genre and month.
    """
    year = floor(col("month_no") / 12)
    month = col("month_no") % 12
    past_sales = when(year < years[-1], col("sale_count"))
    genre_window = Window.partitionBy("genre_id")
    previous_year_sales = F.sum(when(year == years[-1] - 1, past_sales)).over(
        genre_window
    )
    trend = 12 * coalesce(regr_slope(past_sales, year).over(genre_window), lit(0))
    level = greatest(previous_year_sales + TREND_DAMPING * trend, lit(0.0))
    # Add-one smoothing gives a shop with no history uniform seasonality.
    seasonal_weight = (
        coalesce(F.sum(past_sales).over(Window.partitionBy(month)), lit(0)) + 1
    )
    forecast = col("level") * col("season") / F.sum("season").over(genre_window)
    return (
        monthly_genre_totals(Shop.open(spark, data_dir), years)
        .fillna(0, "sale_count")
        .withColumns({"season": seasonal_weight, "level": level})
        .filter(year == years[-1])
        .select(
            "genre_id",
            month_start("month_no").alias("month_start"),
            F.round(forecast, 6).alias("forecast"),
            col("sale_count").alias("actual"),
        )
    )
