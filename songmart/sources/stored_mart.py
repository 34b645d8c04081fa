"""Column definitions for the mart tables, and a reader for the three-table mart dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Columns of each mart table. The first column is the primary key.
MART_COLUMNS = {
    "dim_albums": ("album_id", "album_title", "artist_id"),
    "dim_artist": ("artist_id", "artist_name"),
    "dim_customers": (
        "customer_id",
        "customer_age",
        "customer_gender",
        "customer_nationality",
    ),
    "dim_employees": (
        "employee_id",
        "employee_age",
        "employee_nationality",
        "employee_gender",
    ),
    "dim_track_genre": ("track_id", "genre_id"),
    "dim_tracks": (
        "track_id",
        "track_name",
        "track_author",
        "album_id",
        "playlist_name",
    ),
    "dim_genres": ("genre_id", "genre_name"),
    "dim_addresses": ("address_id", "street", "postal_code", "city", "state"),
    "dim_time": ("time_id", "hour", "minute", "second", "purchase_date"),
    "dim_date": (
        "date_id",
        "date",
        "day",
        "month",
        "year",
        "century",
        "decade",
        "quarter",
    ),
    "fact_sales": (
        "sales_id",
        "quantity",
        "unit_price",
        "total",
        "date_id",
        "time_id",
        "customer_id",
        "employee_id",
        "address_id",
        "track_id",
    ),
}

# Dimensions dumped to `stored_small_dims`. The others are in `stored_large_dims`.
_SMALL_DIMENSIONS = ("dim_employees", "dim_genres", "dim_addresses", "dim_date")


def read_dump(spark: SparkSession, dump_dir: str) -> dict[str, DataFrame]:
    """Read a dump's eleven mart tables without checking key uniqueness or referential integrity.

    The fact table is in `stored_fact_sales`. Dimensions are stored in shared tables, with
    `table_name` as the discriminator column and `row_key` holding each dimension's key.
    """
    fact, small_dims, large_dims = (
        spark.read.parquet(f"{dump_dir}/stored_{suffix}.parquet")
        for suffix in ("fact_sales", "small_dims", "large_dims")
    )

    def extract_table(name: str) -> DataFrame:
        key, *value_columns = MART_COLUMNS[name]
        if name == "fact_sales":
            return fact.select(key, *value_columns)
        df = (small_dims if name in _SMALL_DIMENSIONS else large_dims).filter(
            col("table_name") == name
        )
        return df.select(col("row_key").alias(key), *value_columns)

    return {name: extract_table(name) for name in MART_COLUMNS}
