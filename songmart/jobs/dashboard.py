"""Build the dashboard's chart data as a single table for the charting tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, grouping, inline, lit, struct

from songmart.functions.money import MONEY_TYPE
from songmart.jobs.mart import open_mart
from songmart.operators.frames import union_by_name
from songmart.operators.joins import lookup_join
from songmart.plans.sales import sum_columns
from songmart.plans.star import LiveStar, Star, StoredStar
from songmart.plans.views import numbered_employees, with_genre
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch
from songmart.storage.table import Table, open_table


def refresh_charts(star: Star, charts: Table) -> DataFrame:
    """Overwrite `charts` with one row per `(chart, label, year)`, partitioned by chart.

    All charts are computed in a single pass over the sales and committed in a single write, so
    they always reflect the same snapshot.
    """
    with Scratch(charts.spark) as scratch:
        by_track, by_customer = _aggregate_sales(star, scratch)
        points = union_by_name(
            [
                *_build_catalog_charts(star, by_track),
                *_build_people_charts(star, by_customer),
            ]
        )
        return charts.replace(points, partition_by="chart")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the data for all dashboard charts in one run."""
    star = LiveStar(Shop.open(spark, data_dir))
    return refresh_charts(star, open_table(spark, output_dir, "dashboard"))


def dashboard_from_mart(
    spark: SparkSession, mart_dir: str, output_dir: str
) -> DataFrame:
    """Refresh the dashboard data from the latest published mart instead of an export."""
    star = StoredStar(open_mart(spark, mart_dir))
    return refresh_charts(star, open_table(spark, output_dir, "dashboard"))


def _aggregate_sales(star: Star, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Aggregate sales measures at two grains: (track, genre, year) and (customer, employee)."""
    grains = [["track_id", "genre_id", "year"], ["customer_id", "employee_id"]]
    columns = [column for grain in grains for column in grain]
    totals = (
        star.facts(*columns)
        .groupingSets(grains, *columns)
        .agg(*star.measures(), grouping("track_id").alias("grain"))
    )
    materialized = scratch.keep(totals.drop("priced_count"))
    return materialized.filter("grain = 0"), materialized.filter("grain = 1")


def _build_catalog_charts(star: Star, by_track: DataFrame) -> list[DataFrame]:
    sales_with_genre = with_genre(star, by_track)
    by_genre = sales_with_genre.groupBy("genre").agg(*sum_columns("units"))
    by_genre_year = (
        sales_with_genre.dropna(subset="year")
        .groupBy("genre", "year")
        .agg(*sum_columns("revenue"))
    )
    by_composer = (
        lookup_join(by_track, star.tracks("composer").dropna(), "track_id")
        .groupBy("composer")
        .agg(*sum_columns("sale_count", "revenue"))
    )
    return [
        _to_chart_points(by_genre, "genre", genre_units="units"),
        _to_chart_points(by_genre_year, "genre", genre_year_revenue="revenue"),
        _to_chart_points(
            by_composer,
            "composer",
            composer_tracks_sold="sale_count",
            composer_revenue="revenue",
        ),
    ]


def _build_people_charts(star: Star, by_customer: DataFrame) -> list[DataFrame]:
    by_employee = by_customer.groupBy("employee_id").agg(*sum_columns("sale_count"))
    employees = (
        numbered_employees(star)
        .join(by_employee, "employee_id", "left")
        .fillna(0, "sale_count")
    )
    return [
        _to_chart_points(employees, "position", employee_interactions="sale_count"),
        _to_chart_points(by_customer, "customer_id", customer_purchases="sale_count"),
    ]


def _to_chart_points(
    df: DataFrame, label_column: str, **value_columns: str
) -> DataFrame:
    """Unpivot each row into one point per chart. `value_columns` maps chart names to columns."""
    year = col("year") if "year" in df.columns else lit(None).cast("int")
    points = (
        struct(
            lit(chart).alias("chart"),
            col(label_column).cast("string").alias("label"),
            year.alias("year"),
            col(value_column).cast(MONEY_TYPE).alias("value"),
        )
        for chart, value_column in value_columns.items()
    )
    return df.select(inline(array(*points)))
