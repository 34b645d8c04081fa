"""Fast approximate metrics based on fixed-size sketches."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from songmart.functions.money import safe_divide
from songmart.operators.similarity import SetSimilaritySearch
from songmart.plans.sales import (
    track_catalog,
    sale_counts,
    deduplicated_sales,
    sales_with_duplicates,
    sum_columns,
)
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch
from songmart.storage.table import open_table

# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error under 1%.
SKETCH_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_customer_sketches(shop: Shop) -> DataFrame:
    """Compute the sale count and a mergeable HLL `sketch` of customer IDs per genre and year."""
    return (
        deduplicated_sales(shop, "genre_id", "year", "customer_id")
        .filter(col("genre_id").isNotNull() & col("year").isNotNull())
        .groupBy("genre_id", "year")
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per genre and year; a null year marks the all-years total.

    The yearly sketches are stored, and all results are computed from them without rescanning sales.
    """
    sketch_table = open_table(spark, output_dir, "buyer_sketches")
    estimated_buyers = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketch_table.replace(build_customer_sketches(Shop.open(spark, data_dir)))
        .groupingSets([["genre_id", "year"], ["genre_id"]], "genre_id", "year")
        .agg(*sum_columns("sale_count"), estimated_buyers.alias("buyers"))
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice totals per billing country."""
    quantiles = percentile_approx("total", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        Shop.open(spark, data_dir)
        .unique("invoices", "billing_country", "total")
        .filter(col("total").isNotNull())
        .groupBy("billing_country")
        .agg(
            count("*").alias("invoice_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the heavy hitters: tracks that account for at least 1 / `one_in` of all sales.

    Despite the name, the counts are exact. A sketch would require validating every line against
    the catalog first, which costs more than aggregating by track and validating the result.
    """
    shop = Shop.open(spark, data_dir)
    track_sales = Scratch(spark).keep(sale_counts(shop, "track_id"))
    total_sales = lit(track_sales.agg(F.sum("sale_count")).first()[0]).cast("long")
    heavy_hitters = track_sales.filter(col("sale_count") * one_in >= total_sales)
    return heavy_hitters.join(track_catalog(shop, "track_name"), "track_id").select(
        "track_id",
        "track_name",
        col("sale_count").alias("estimated_sales"),
        total_sales.alias("all_sales"),
    )


def approx_similar_customers(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_tracks: int = 5,
) -> DataFrame:
    """Find customer pairs whose purchased tracks have a Jaccard similarity of at least `threshold`.

    Despite the name, no pairs are missed. Nearly every customer owns the best-selling track, which
    would fill MinHash buckets with false positives. The exact search generates candidate pairs
    from each customer's rarest tracks instead.
    """
    scratch = Scratch(spark)
    sales = sales_with_duplicates(Shop.open(spark, data_dir), "customer_id", "track_id")
    customer_tracks = scratch.keep(sales.distinct().toDF("owner", "item"))
    pairs = SetSimilaritySearch(
        customer_tracks, threshold, scratch, min_size=min_tracks
    ).pairs()
    return pairs.select(
        col("a").alias("customer_a"),
        col("b").alias("customer_b"),
        col("shared").alias("shared_tracks"),
        safe_divide("shared", "combined").alias("similarity"),
    )
