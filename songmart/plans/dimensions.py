"""Builders for the nine dimension tables and the track-genre bridge table.

Entities with a source id keep it as their key. Addresses, dates and times get consecutive
surrogate keys in natural sort order, so keys are deterministic across builds.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    dayofmonth,
    floor,
    hour,
    lit,
    minute,
    month,
    quarter,
    second,
)

from songmart.functions.calendar import age_in_year, day_of, truncate_to_second
from songmart.functions.text import extract_street
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import add_row_numbers, rank_distinct_values
from songmart.periods import AS_OF
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Primary key column of each dimension table in the mart.
DIMENSION_KEYS = {
    "dim_albums": "album_id",
    "dim_artist": "artist_id",
    "dim_customers": "customer_id",
    "dim_employees": "employee_id",
    "dim_track_genre": "track_id",
    "dim_tracks": "track_id",
    "dim_genres": "genre_id",
    "dim_addresses": "address_id",
    "dim_time": "time_id",
    "dim_date": "date_id",
}

# Natural key of the time dimension, in chronological sort order.
TIME_PARTS = ("purchase_date", "hour", "minute", "second")

# Natural key of an address, in the sort order used to assign surrogate keys.
ADDRESS_PARTS = ("address", "postal_code", "city", "state")


def build_dimension(
    name: str, shop: Shop, as_of: date = AS_OF, scratch: Scratch | None = None
) -> DataFrame:
    """Build the named dimension from the source tables."""
    builders = {
        "dim_albums": lambda: build_dim_albums(shop),
        "dim_artist": lambda: build_dim_artist(shop),
        "dim_customers": lambda: build_dim_customers(shop),
        "dim_employees": lambda: build_dim_employees(shop, as_of),
        "dim_track_genre": lambda: build_dim_track_genre(shop),
        "dim_tracks": lambda: tracks(shop),
        "dim_genres": lambda: build_dim_genres(shop),
        "dim_addresses": lambda: build_dim_addresses(
            shop, scratch or Scratch(shop.spark)
        ),
        "dim_time": lambda: build_dim_time(shop),
        "dim_date": lambda: build_dim_date(shop),
    }
    return builders[name]()


def build_dim_albums(shop: Shop) -> DataFrame:
    """Build the album dimension, including albums whose artist does not exist."""
    return shop.unique("albums", "title", "artist_id").withColumnRenamed(
        "title", "album_title"
    )


def build_dim_artist(shop: Shop) -> DataFrame:
    """Build the artist dimension with each artist's id and name."""
    return shop.unique("artists", "artist_name")


def build_dim_genres(shop: Shop) -> DataFrame:
    """Build the genre dimension. Ids that share a name remain separate rows."""
    return shop.unique("genres", "genre_name")


def build_dim_customers(shop: Shop) -> DataFrame:
    """Build the customer dimension, including customers with no purchases."""
    return shop.unique("shop_customers", "country").select(*customer_columns())


def customer_columns() -> list[str | Column]:
    """Return the customer columns. Age and gender are typed nulls until the source has them."""
    return [
        "customer_id",
        lit(None).cast("int").alias("customer_age"),
        lit(None).cast("string").alias("customer_gender"),
        col("country").alias("customer_nationality"),
    ]


def build_dim_employees(shop: Shop, as_of: date) -> DataFrame:
    """Build the employee dimension, with ages calculated for the year of `as_of`."""
    return shop.unique("employees", "birth_date", "country").select(
        *employee_columns(as_of)
    )


def employee_columns(as_of: date) -> list[str | Column]:
    """Map source columns to employee dimension columns. Gender is a typed null placeholder."""
    return [
        "employee_id",
        age_in_year("birth_date", as_of).alias("employee_age"),
        col("country").alias("employee_nationality"),
        lit(None).cast("string").alias("employee_gender"),
    ]


def build_dim_track_genre(shop: Shop) -> DataFrame:
    """Build the track-genre bridge table, excluding tracks with no matching genre."""
    matched = lookup_join(
        shop.unique("tracks", "genre_id"), shop.unique("genres"), "genre_id"
    )
    return matched.select("track_id", "genre_id")


def tracks(shop: Shop) -> DataFrame:
    """Build the track dimension with each track's author and album.

    The album title is exposed as `playlist_name` because the dashboards expect that name.
    """
    catalog = shop.unique("tracks", "track_name", "composer", "album_id")
    return lookup_join(
        catalog, shop.unique("albums", "title"), "album_id", "left"
    ).select(
        "track_id",
        "track_name",
        col("composer").alias("track_author"),
        "album_id",
        col("title").alias("playlist_name"),
    )


def build_dim_addresses(shop: Shop, scratch: Scratch) -> DataFrame:
    """Build the dimension of distinct employee addresses, keyed in `ADDRESS_PARTS` order."""
    addresses = (
        shop.table("employees")
        .dropna(subset="address")
        .select(*ADDRESS_PARTS)
        .distinct()
    )
    numbered = add_row_numbers(
        addresses, [*map(asc_nulls_last, ADDRESS_PARTS)], "address_id", scratch
    )
    return numbered.select(
        "address_id", extract_street("address").alias("street"), *ADDRESS_PARTS[1:]
    )


def build_dim_time(shop: Shop) -> DataFrame:
    """Build the dimension of invoice times at one-second grain, keyed in time order, nulls last."""
    timestamps = (
        shop.table("invoices")
        .select(truncate_to_second("invoice_date").alias("time"))
        .distinct()
    )
    numbered = rank_distinct_values(timestamps, "time", day_of("time"), "time_id")
    return numbered.select("time_id", *time_columns("time"))


def time_columns(timestamp_col: str) -> list[Column]:
    """Extract `TIME_PARTS` from a timestamp, in the dimension's column order."""
    return [
        hour(timestamp_col).alias("hour"),
        minute(timestamp_col).alias("minute"),
        second(timestamp_col).alias("second"),
        day_of(timestamp_col).alias("purchase_date"),
    ]


def build_dim_date(shop: Shop) -> DataFrame:
    """Build the dimension of distinct invoice dates, keyed in date order, nulls last."""
    dates = (
        shop.table("invoices").select(day_of("invoice_date").alias("date")).distinct()
    )
    numbered = rank_distinct_values(dates, "date", F.year("date"), "date_id")
    return numbered.select("date_id", "date", *date_columns("date"))


def date_columns(date_col: str) -> list[Column]:
    """Derive the calendar hierarchy. 2000 is in century 20, 2001 in 21; 2021 is in decade 202."""
    year = F.year(date_col)
    return [
        dayofmonth(date_col).alias("day"),
        month(date_col).alias("month"),
        year.alias("year"),
        ceil(year / 100).cast("int").alias("century"),
        floor(year / 10).cast("int").alias("decade"),
        quarter(date_col).alias("quarter"),
    ]
