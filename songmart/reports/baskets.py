"""Market basket analysis, treating each invoice as a basket."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from songmart.operators.cooccurrence import frequent_pairs
from songmart.operators.itemsets import frequent_itemsets
from songmart.plans.sales import sales_with_duplicates
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch


def tracks_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return the track pairs that co-occur on at least `min_baskets` invoices.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    scratch = Scratch(spark)
    sales = sales_with_duplicates(Shop.open(spark, data_dir), "invoice_id", "track_id")
    basket_items = scratch.keep(sales.distinct().toDF("basket", "item"))
    total_baskets = basket_items.select("basket").distinct().count()
    count_product = col("count_a").cast("double") * col("count_b")
    return frequent_pairs(basket_items, min_baskets, scratch).select(
        col("a").alias("track_a"),
        col("b").alias("track_b"),
        "together",
        col("count_a").alias("baskets_a"),
        col("count_b").alias("baskets_b"),
        (col("together") * float(total_baskets) / count_product).alias("lift"),
    )


def frequent_genre_sets(
    spark: SparkSession,
    data_dir: str,
    min_share: Fraction = Fraction(1, 200),
    min_baskets: int = 10,
) -> DataFrame:
    """Return genre itemsets of any size whose support meets both `min_share` and `min_baskets`.

    Basket size is bounded by the number of genres, regardless of the invoice's line count.
    """
    scratch = Scratch(spark)
    baskets = scratch.keep(
        sales_with_duplicates(Shop.open(spark, data_dir), "invoice_id", "genre_id")
        .filter(col("genre_id").isNotNull())
        .groupBy("invoice_id")
        .agg(sort_array(collect_set("genre_id")).alias("items"))
        .groupBy("items")
        .count()
    )
    total_baskets = baskets.agg(F.sum("count")).first()[0] or 0
    min_support_count = max(math.ceil(min_share * total_baskets), min_baskets)
    return frequent_itemsets(baskets, min_support_count, scratch).select(
        array_join(col("items").cast("array<string>"), ",").alias("genre_ids"),
        size("items").alias("set_size"),
        col("count").alias("basket_count"),
    )
