"""Valid sales: invoice lines with a matching track, invoice and customer.

Callers request the columns they need, so no others are read or shuffled:

* line: `invoice_line_id`, `invoice_id`, `track_id`, `quantity` and `unit_price`
* track: `track_name`, `composer`, `album_id`, `media_type_id` and `genre_id` (null if the genre
  does not exist)
* invoice: any source column, plus the derived `day`, `week`, `month_no` and `year`
* customer: `nationality` and `employee_id` (null if the support employee does not exist)
"""

from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from songmart.functions.calendar import day_of, month_number, week_of
from songmart.functions.money import money_sum
from songmart.operators.frames import repartition_by_keys
from songmart.operators.joins import lookup_join, null_if_unknown
from songmart.operators.ranking import deduplicate_by_key
from songmart.operators.salting import salted_lookup, repartition_with_salt
from songmart.sources.schemas import TABLES
from songmart.sources.shop import Shop

# Natural key of a sale, in the sort order used to assign `sales_id`.
SALE_KEY = ("invoice_id", "invoice_line_id")

# Deduplication key: the partition and sort keys of `join_lines_to_invoices`, plus the line id.
DEDUP_KEY = ("invoice_id", "salt", "invoice_line_id")

# Columns used to calculate a sale's amount.
PRICING_COLUMNS = ("quantity", "unit_price")

# The additive measures. `priced_count` counts sales with a non-null amount.
MEASURES = ("sale_count", "priced_count", "units", "revenue")

_TRACK_COLUMNS = ("track_name", "composer", "album_id", "media_type_id", "genre_id")
_CUSTOMER_COLUMNS = {"nationality": "country", "employee_id": "support_rep_id"}
_PERIODS = {"day": day_of, "week": week_of, "month_no": month_number, "year": year}

# Grouping by track and these columns still yields far fewer rows than there are invoice lines.
_LOW_CARDINALITY_COLUMNS = {"year", "month_no", "employee_id"}


def sales_with_duplicates(shop: Shop, *columns: str) -> DataFrame:
    """Return sales including duplicates, for callers that deduplicate downstream."""
    track_columns = _filter_columns(columns, _TRACK_COLUMNS)
    lines = join_lines_to_tracks(
        shop, shop.unique("tracks", *track_columns, partitions=shop.track_partitions)
    )
    return _billed(with_known_genre(lines, shop), shop, columns)


def deduplicated_sales(shop: Shop, *columns: str) -> DataFrame:
    """Return one row per sale with `SALE_KEY` and the requested `columns`."""
    return deduplicate_lines(sales_with_duplicates(shop, *DEDUP_KEY, *columns))


def sales_totals(shop: Shop, *grain: str) -> DataFrame:
    """Aggregate `MEASURES` for each combination of the `grain` columns that has sales.

    Lines are pre-aggregated by track before the catalog join when that greatly reduces the row
    count. This shuffles them only once and removes track skew. On large datasets the per-track
    totals would overload their tasks, so lines are joined to the catalog first, using
    `line_partitions` partitions.
    """
    track_columns = _filter_columns(grain, _TRACK_COLUMNS)
    other_columns = [
        column for column in grain if column not in ("track_id", *track_columns)
    ]
    if "track_id" not in grain and not _LOW_CARDINALITY_COLUMNS.issuperset(
        other_columns
    ):
        return (
            deduplicated_sales(shop, *grain, *PRICING_COLUMNS)
            .groupBy(*grain)
            .agg(*measures())
        )
    lines = deduplicate_lines(
        _billed(
            shop.lines(),
            shop,
            [*DEDUP_KEY, "track_id", *other_columns, *PRICING_COLUMNS],
        )
    )
    if shop.line_partitions and "track_id" not in grain:
        tracks = track_catalog(shop, *track_columns, partitions=shop.track_partitions)
        return _join_tracks(lines, shop, tracks).groupBy(*grain).agg(*measures())
    totals = track_totals(lines, shop, measures(), *other_columns)
    by_track = with_track(
        totals, shop, *track_columns, partitions=shop.track_partitions
    )
    return (
        by_track
        if "track_id" in grain
        else by_track.groupBy(*grain).agg(*sum_columns(*MEASURES))
    )


def track_totals(
    lines: DataFrame, shop: Shop, aggregates: Sequence[Column], *columns: str
) -> DataFrame:
    """Group `lines` by track and `columns`, computing `MEASURES` with `aggregates`.

    On large datasets the result is partitioned by track into `line_partitions` partitions, which
    downstream joins on track reuse. Hot tracks are salted and partially aggregated first.
    """
    keys = ("track_id", *columns)
    partitions = shop.line_partitions
    if not shop.hot_tracks:
        return (
            repartition_by_keys(lines, partitions, "track_id")
            .groupBy(*keys)
            .agg(*aggregates)
        )
    salted = repartition_with_salt(
        lines, "track_id", shop.hot_tracks, "invoice_line_id", partitions
    )
    partial_totals = salted.groupBy(*keys, "salt").agg(*aggregates)
    return (
        repartition_by_keys(partial_totals, partitions, "track_id")
        .groupBy(*keys)
        .agg(*sum_columns(*MEASURES))
    )


def sale_counts(shop: Shop, *grain: str) -> DataFrame:
    """Return only `sale_count` from `sales_totals`, which avoids reading quantities and prices."""
    return sales_totals(shop, *grain).select(*grain, "sale_count")


def measures(weight: Column | int = 1) -> list[Column]:
    """Return the `MEASURES` aggregates over `PRICING_COLUMNS`, counting each row `weight` times."""
    quantity = col("quantity")
    price = col("unit_price")
    return [
        F.sum(lit(weight)).alias("sale_count"),
        F.sum(when(quantity.isNotNull() & price.isNotNull(), weight)).alias(
            "priced_count"
        ),
        F.sum(weight * quantity).alias("units"),
        money_sum(weight * quantity * price).alias("revenue"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return expressions that sum pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]


def track_catalog(
    shop: Shop, *columns: str, partitions: int | None = None
) -> DataFrame:
    """Return deduplicated tracks with `columns`, setting any unmatched `genre_id` to null."""
    return with_known_genre(
        shop.unique("tracks", *columns, partitions=partitions), shop
    )


def customer_invoices(shop: Shop, *columns: str) -> DataFrame:
    """Return `invoice_id` and `columns` for deduplicated invoices with a matching customer."""
    periods = {
        name: _PERIODS[name]("invoice_date")
        for name in _filter_columns(columns, _PERIODS)
    }
    invoice_columns = [
        name for name in columns if name not in ("customer_id", *_CUSTOMER_COLUMNS)
    ]
    with_periods = shop.table("invoices").withColumns(periods)
    invoices = with_periods.select("invoice_id", "customer_id", *invoice_columns)
    customer_columns = _filter_columns(columns, _CUSTOMER_COLUMNS)
    customers = _customers(shop, *customer_columns, partitions=shop.customer_partitions)
    return join_invoices_to_customers(invoices, shop, customers).select(
        "invoice_id", *columns
    )


def join_lines_to_tracks(shop: Shop, tracks: DataFrame) -> DataFrame:
    """Join invoice lines to `tracks`, which must be unique by id. Hot tracks are salted."""
    return _join_tracks(shop.lines(), shop, tracks)


def with_track(
    df: DataFrame, shop: Shop, *columns: str, partitions: int | None = None
) -> DataFrame:
    """Inner join `df` to tracks. `columns` and `partitions` behave as in `track_catalog`."""
    tracks = shop.unique("tracks", *columns, partitions=partitions)
    return with_known_genre(lookup_join(df, tracks, "track_id"), shop)


def with_known_genre(df: DataFrame, shop: Shop) -> DataFrame:
    """Set `genre_id`, if present, to null where it has no match in the genres table."""
    if "genre_id" not in df.columns:
        return df
    return null_if_unknown(df, shop.unique("genres"), "genre_id")


def with_customer(df: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Inner join `df` to customers, adding `nationality` and `employee_id` if requested."""
    return lookup_join(df, _customers(shop, *columns), "customer_id")


def join_invoices_to_customers(
    invoices: DataFrame, shop: Shop, customers: DataFrame
) -> DataFrame:
    """Join `invoices` to `customers`, which must be unique by id, and deduplicate the invoices.

    Returns one row per invoice, with its source row count in `invoice_rows`. Duplicates share a
    customer, so on large datasets one shuffle into `line_partitions` covers both steps. Hot
    customers are salted, and invoices are deduplicated first if duplicates would overload a task.
    """

    def collapse_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("invoice_rows").columns).agg(
            *sum_columns("invoice_rows")
        )

    with_counts = invoices.withColumn("invoice_rows", lit(1))
    partitions = shop.line_partitions
    if partitions is None:
        return lookup_join(collapse_duplicates(with_counts), customers, "customer_id")
    join_input = (
        collapse_duplicates(with_counts) if shop.has_crowded_invoice else with_counts
    )
    lookup_df = customers.hint("merge")
    hot_keys = shop.hot_customers
    joined = salted_lookup(
        join_input,
        lookup_df,
        "customer_id",
        hot_keys,
        "invoice_id",
        partitions=partitions,
    )
    return collapse_duplicates(joined).drop("salt")


def join_lines_to_invoices(
    lines: DataFrame, shop: Shop, invoices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join lines to `invoices`, which must be unique by id, partitioning the result by invoice.

    Deduplicating the lines requires a shuffle anyway. Duplicates share an invoice, so one shuffle
    covers the join, deduplication and any per-invoice aggregation. Hot invoices are salted.

    A sort-merge join is forced because it can spill to disk. Otherwise the planner would broadcast
    lines whose files are small, regardless of row count, and join them in one or two tasks. The
    partition count scales with the number of lines, which keeps per-task memory bounded.
    """
    lookup_df = invoices.hint("merge")
    hot_keys = shop.hot_invoices
    partitions = shop.line_partitions
    return salted_lookup(
        lines, lookup_df, "invoice_id", hot_keys, "invoice_line_id", how, partitions
    )


def deduplicate_lines(joined_lines: DataFrame) -> DataFrame:
    """Deduplicate the output of `join_lines_to_invoices` without an additional shuffle."""
    return deduplicate_by_key(joined_lines, DEDUP_KEY).drop("salt")


def _billed(lines: DataFrame, shop: Shop, columns: Sequence[str]) -> DataFrame:
    """Return `columns` for lines with a matching invoice and customer."""
    output_columns = list(dict.fromkeys(columns))
    line_columns = (*TABLES["invoice_lines"].columns, *DEDUP_KEY, *_TRACK_COLUMNS)
    invoice_columns = [name for name in output_columns if name not in line_columns]
    return join_lines_to_invoices(
        lines, shop, customer_invoices(shop, *invoice_columns)
    ).select(*output_columns)


def _customers(shop: Shop, *columns: str, partitions: int | None = None) -> DataFrame:
    """Return deduplicated customers with `columns`, setting any unmatched `employee_id` to null."""
    source_columns = [_CUSTOMER_COLUMNS[name] for name in columns]
    source_df = shop.unique("shop_customers", *source_columns, partitions=partitions)
    customers = source_df.toDF("customer_id", *columns)
    if "employee_id" not in columns:
        return customers
    return null_if_unknown(customers, shop.unique("employees"), "employee_id")


def _join_tracks(lines: DataFrame, shop: Shop, tracks: DataFrame) -> DataFrame:
    hot_keys = shop.hot_tracks
    partitions = shop.line_partitions
    joined = salted_lookup(
        lines, tracks, "track_id", hot_keys, "invoice_line_id", partitions=partitions
    )
    return joined.drop("salt")


def _filter_columns(columns: Sequence[str], allowed: Container[str]) -> list[str]:
    return [column for column in columns if column in allowed]
