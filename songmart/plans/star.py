"""Star schema interface for the analysis views: dimensions and additive fact aggregates."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame

from songmart.operators.joins import lookup_join
from songmart.periods import AS_OF
from songmart.plans.dimensions import build_dimension
from songmart.plans.sales import (
    PRICING_COLUMNS,
    track_catalog,
    measures,
    deduplicated_sales,
    sales_totals,
)
from songmart.sources.shop import Shop
from songmart.storage.release import Release


class Star(ABC):
    """Interface that lets the same views run on source tables or a materialized mart."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return the named dimension table."""

    @abstractmethod
    def tracks(self, *columns: str) -> DataFrame:
        """Return one row per `track_id`, with any of `track_name`, `composer` and `genre_id`."""

    @abstractmethod
    def facts(self, *columns: str) -> DataFrame:
        """Return fact rows with `quantity`, `unit_price` and the requested `columns`.

        `columns` may include `track_id`, `genre_id`, `customer_id`, `employee_id` and `year`.
        """

    def measures(self) -> list[Column]:
        """Return the aggregate expressions that compute the additive measures from `facts`."""
        return measures()

    def totals(self, *grain: str) -> DataFrame:
        """Aggregate the additive measures by the `grain` columns.

        Views join names and other wide columns after aggregation. A hot key is then a single
        row, so it cannot skew the join.
        """
        return self.facts(*grain).groupBy(*grain).agg(*self.measures())

    def sold_tracks(self, *columns: str) -> DataFrame:
        """Return `totals` per `track_id`, with the requested `columns` from `tracks`."""
        return self.totals("track_id").join(self.tracks(*columns), "track_id")


class LiveStar(Star):
    """A star schema computed on the fly from source tables, without storing or numbering sales."""

    def __init__(self, shop: Shop, as_of: date = AS_OF):
        self.shop = shop
        self.as_of = as_of

    def dimension(self, name: str) -> DataFrame:
        return build_dimension(name, self.shop, self.as_of)

    def tracks(self, *columns: str) -> DataFrame:
        return track_catalog(self.shop, *columns, partitions=self.shop.track_partitions)

    def facts(self, *columns: str) -> DataFrame:
        return deduplicated_sales(self.shop, *columns, *PRICING_COLUMNS)

    def totals(self, *grain: str) -> DataFrame:
        return sales_totals(self.shop, *grain)

    def sold_tracks(self, *columns: str) -> DataFrame:
        return self.totals("track_id", *columns)


class StoredStar(Star):
    """A star schema read from a completed mart build."""

    def __init__(self, mart: Release):
        self.mart = mart

    def dimension(self, name: str) -> DataFrame:
        return self.mart.read(name)

    def tracks(self, *columns: str) -> DataFrame:
        tracks = self.dimension("dim_tracks").withColumnRenamed(
            "track_author", "composer"
        )
        if "genre_id" in columns:
            tracks = tracks.join(self.dimension("dim_track_genre"), "track_id", "left")
        return tracks.select("track_id", *columns)

    def facts(self, *columns: str) -> DataFrame:
        facts = self.mart.read("fact_sales")
        if "year" in columns:
            facts = lookup_join(facts, self.dimension("dim_date"), "date_id", "left")
        if "genre_id" in columns:
            facts = lookup_join(
                facts, self.dimension("dim_track_genre"), "track_id", "left"
            )
        return facts.select(*columns, *PRICING_COLUMNS)
