"""Schemas of the three mart dump tables, and a generator of synthetic corrupt rows."""

import random
from datetime import date
from decimal import Decimal

import pyarrow as pa


def _fields(data_type: pa.DataType, names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, data_type) for name in names.split()]


DUMP_SCHEMAS = {
    "stored_fact_sales": pa.schema(
        _fields(
            pa.int64(),
            "sales_id date_id time_id customer_id employee_id address_id track_id",
        )
        + _fields(pa.int32(), "quantity")
        + _fields(pa.decimal128(10, 2), "unit_price")
        + _fields(pa.decimal128(21, 2), "total")
    ),
    "stored_large_dims": pa.schema(
        _fields(pa.int64(), "row_key artist_id album_id genre_id")
        + _fields(pa.int32(), "customer_age hour minute second")
        + _fields(
            pa.string(), "table_name customer_gender customer_nationality artist_name"
        )
        + _fields(pa.string(), "album_title track_name track_author playlist_name")
        + _fields(pa.date32(), "purchase_date")
    ),
    "stored_small_dims": pa.schema(
        _fields(pa.int64(), "row_key")
        + _fields(pa.int32(), "employee_age day month year century decade quarter")
        + _fields(
            pa.string(), "table_name employee_nationality employee_gender genre_name"
        )
        + _fields(pa.string(), "street postal_code city state")
        + _fields(pa.date32(), "date")
    ),
}

_TABLE_NAMES = (
    "dim_albums dim_artist dim_customers dim_employees dim_track_genre dim_tracks dim_genres "
    "dim_addresses dim_time dim_date DIM_TRACKS"
).split()


def make_corrupt_dump(rng: random.Random) -> dict[str, list[dict]]:
    """Generate a dump with exact and conflicting duplicates and null or orphaned foreign keys."""

    def random_value(field: pa.Field):
        number = rng.randrange(8)
        if field.name in ("sales_id", "row_key", "table_name"):
            key_domains = {
                "sales_id": range(900),
                "row_key": range(7),
                "table_name": _TABLE_NAMES,
            }
            return rng.choice(key_domains[field.name])
        if rng.random() < 0.15:
            return None
        if pa.types.is_decimal(field.type):
            return Decimal(number)
        return {pa.string(): "ab"[: number % 3], pa.date32(): date.min}.get(
            field.type, number
        )

    tables = {}
    for name, schema in DUMP_SCHEMAS.items():
        rows = [
            {field.name: random_value(field) for field in schema} for _ in range(300)
        ]
        tables[name] = rows + rng.choices(rows, k=60)
    return tables
