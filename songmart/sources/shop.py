"""A consistent snapshot of the shop's source tables."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from songmart.operators.frames import partitions_for
from songmart.operators.numbering import compute_range_boundaries
from songmart.operators.salting import balanced_counts, hot_keys
from songmart.sources.schemas import TABLES

# Maximum number of invoice lines in a batch whose join keys are small enough to broadcast.
SMALL_BATCH_ROWS = 1_000_000


class Shop:
    """Provides access to the source tables by name.

    Tables may contain duplicates: rows that share an ID are identical. Any other column may be
    null, and foreign keys may be orphaned.

    Each table is opened once, so all plans built from one `Shop` see the same files. If the
    invoice lines are derived, `raw_lines` holds the stored lines they are derived from.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        raw_lines: DataFrame | None = None,
    ):
        self.spark = spark
        self._open_table = cache(open_table)
        self._raw_lines = raw_lines

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Open the export in `data_dir`, with one `<table>.parquet` file or directory per table."""

        def open_table(name: str) -> DataFrame:
            return spark.read.schema(TABLES[name].schema).parquet(
                f"{data_dir}/{name}.parquet"
            )

        return cls(spark, open_table)

    def with_tables(self, **tables: DataFrame) -> "Shop":
        """Return a new `Shop` with the given tables replaced."""
        return Shop(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def with_batch(self, lines: DataFrame) -> "Shop":
        """Return a new `Shop` restricted to a materialized batch of invoice lines.

        If the batch is small, and much smaller than the invoices table, related tables are filtered
        with broadcast semi joins. Only referenced rows are then shuffled, regardless of table size.
        """
        line_count = lines.count()
        if line_count > SMALL_BATCH_ROWS or 2 * line_count > self._invoice_count:
            return self.with_tables(invoice_lines=lines)

        def filter_referenced_rows(name: str, df: DataFrame) -> DataFrame:
            key = TABLES[name].key
            return self.table(name).join(
                broadcast(df.select(key).distinct()), key, "left_semi"
            )

        invoices = filter_referenced_rows("invoices", lines)
        return self.with_tables(
            invoice_lines=lines,
            invoices=invoices,
            tracks=filter_referenced_rows("tracks", lines),
            shop_customers=filter_referenced_rows("shop_customers", invoices),
        )

    def with_invoices_where(self, condition: Column) -> "Shop":
        """Return a new `Shop` with invoices, and therefore sales, filtered by `condition`."""
        return self.with_tables(invoices=self.table("invoices").filter(condition))

    def table(self, name: str) -> DataFrame:
        """Return the table as stored, including duplicates."""
        return self._open_table(name)

    def unique(
        self, name: str, *columns: str, partitions: int | None = None
    ) -> DataFrame:
        """Return the table's key and `columns`, deduplicated.

        Duplicates are combined map-side, or across `partitions` if given; see `balanced_counts`.
        """
        key = TABLES[name].key
        df = self.table(name).select(*key, *columns)
        return (
            balanced_counts(df, key, partitions).drop("count")
            if partitions
            else df.distinct()
        )

    def lines(self) -> DataFrame:
        """Return invoice lines prepared for a shuffle, each representing `stored_rows` source rows.

        Duplicates are usually kept, since the invoice join co-locates them at no extra cost. If one
        line has enough duplicates to skew a task, the lines are pre-aggregated instead.
        """
        df = self.table("invoice_lines")
        if self.hot_invoices and self._hot("invoice_line_id"):
            return df.groupBy(*df.columns).agg(count("*").alias("stored_rows"))
        return df.withColumn("stored_rows", lit(1))

    @cached_property
    def line_partitions(self) -> int | None:
        """Shuffle partition count for invoice lines; see `partitions_for`."""
        return partitions_for(self._stored_lines)

    @cached_property
    def track_partitions(self) -> int | None:
        """Partition count for deduplicating tracks. Only computed for large datasets."""
        return partitions_for(self.table("tracks")) if self.line_partitions else None

    @cached_property
    def customer_partitions(self) -> int | None:
        """Partition count for deduplicating customers. Only computed for large datasets."""
        return (
            partitions_for(self.table("shop_customers"))
            if self.line_partitions
            else None
        )

    @cached_property
    def entry_partitions(self) -> int | None:
        """Shuffle partition count for playlist entries."""
        return partitions_for(self.table("playlist_tracks"))

    @cached_property
    def hot_invoices(self) -> list[int | None]:
        """Invoice IDs that are hot keys in the invoice lines. Detection scans only that column."""
        return self._hot("invoice_id")

    @cached_property
    def hot_tracks(self) -> list[int | None]:
        """Track IDs that would skew a shuffle into `line_partitions`; empty if that is unset."""
        return self._hot("track_id") if self.line_partitions else []

    @cached_property
    def hot_customers(self) -> list[int | None]:
        """Customer IDs with enough invoices to skew a shuffle into `line_partitions`."""
        return self._hot_on_invoices("customer_id") if self.line_partitions else []

    @cached_property
    def has_crowded_invoice(self) -> bool:
        """Whether any invoice has enough duplicates to skew a shuffle into `line_partitions`."""
        return bool(self.hot_customers and self._hot_on_invoices("invoice_id"))

    @cached_property
    def line_cuts(self) -> list[Row]:
        """(Invoice ID, line ID) boundaries that split the lines into roughly equal ranges."""
        ids = self._stored_lines.select("invoice_id", "invoice_line_id")
        return compute_range_boundaries(ids, ids.columns)

    def _hot(self, key: str) -> list[int | None]:
        return hot_keys(self._stored_lines, key, partitions=self.line_partitions)

    def _hot_on_invoices(self, key: str) -> list[int | None]:
        return hot_keys(self.table("invoices"), key, partitions=self.line_partitions)

    @property
    def _stored_lines(self) -> DataFrame:
        """The stored invoice lines, which are cheap to count and sample while building a plan."""
        return (
            self.table("invoice_lines") if self._raw_lines is None else self._raw_lines
        )

    @cached_property
    def _invoice_count(self) -> int:
        return self.table("invoices").count()
