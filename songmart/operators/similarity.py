"""Exact Jaccard set similarity search that avoids comparing all pairs.

Four filters prune candidate pairs before verification, with no false negatives:

* Prefix filter. With items sorted rarest first, similar sets share one of their first few items.
  Popular items therefore generate no candidates, but still count toward the similarity.
* Positional filter. Both sets must have enough items left after the first shared one (Xiao et al.,
  "Efficient Similarity Joins for Near Duplicate Detection", 2008).
* Count filter. If prefixes are extended by k items, similar sets share k more prefix items (Wang
  et al., "Can We Beat the Prefix Filtering?", 2012). This prunes sets that are too large for their
  signatures, which are also the most expensive to verify.
* Signature filter. Each item flips one bit of a short signature, so the Hamming distance between
  two signatures is a lower bound on the number of items in which the sets differ.

Only small sets are stored in a single row. Large ones are hash-partitioned by item into slices.
If two sets are similar, so is at least one pair of their corresponding slices.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from songmart.operators.frames import repartition_for_parallelism, union_by_name
from songmart.operators.graphs import connected_components
from songmart.operators.joins import TILE_ROWS, fan_out, lookup_join
from songmart.storage.scratch import Scratch

ITEMS_PER_SLICE = 16384

_SIGNATURE_COLUMNS = tuple(f"bits_{word}" for word in range(4))

# Slices are joined on a shared item and on the number of slices their sets were split into.
_CANDIDATE_JOIN_KEY = ("item", "slices")


class SetSimilaritySearch:
    """Jaccard similarity search at `threshold` over the sets in distinct `entries(owner, item)`."""

    def __init__(
        self,
        entries: DataFrame,
        threshold: Fraction,
        scratch: Scratch,
        min_size: int = 1,
        slice_items: int = ITEMS_PER_SLICE,
        tile_rows: int = TILE_ROWS,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity threshold is above 0 and at most 1, not {threshold}"
            )
        self.threshold = threshold
        self.scratch = scratch
        self.tile_rows = tile_rows
        self._slices = scratch.keep(self._cut(entries, min_size, slice_items))

    def pairs(self) -> DataFrame:
        """Return similar owners `a < b` with intersection (`shared`) and union (`combined`) sizes."""
        prefixes = self._prefixes()
        return self._verified(self._candidates(prefixes, prefixes, _CANDIDATE_JOIN_KEY))

    def groups(self) -> DataFrame:
        """Cluster owners connected by similar pairs, in the format of `connected_components`.

        A large cluster of duplicates has too many pairs to enumerate. When there are hot items,
        identical sets are deduplicated and near-duplicates are linked through a few pivots. Members
        of a hot item's dominant component are then never compared with each other.
        """
        prefixes = self._prefixes()
        if self._pivots(prefixes).isEmpty():
            return connected_components(self.pairs(), self.scratch)

        duplicates = self.scratch.keep(self._equal_sets())
        prefixes = lookup_join(
            prefixes, duplicates.select(col("b").alias("owner")), "owner", "left_anti"
        )
        pivots = self.scratch.keep(self._pivots(prefixes))
        pivot_pairs = lookup_join(prefixes, pivots, _CANDIDATE_JOIN_KEY).withColumn(
            "pivot", explode("pivots")
        )
        components = connected_components(
            self._verified(_normalize_pair_order(pivot_pairs, "owner", "pivot")),
            self.scratch,
        )

        flagged_prefixes = self.scratch.keep(
            _flag_dominant_component(
                prefixes, pivots.select(*_CANDIDATE_JOIN_KEY), components
            )
        )
        flags_to_probe = when(col("is_outsider"), lit([False, True])).otherwise(
            lit([False])
        )
        probes = flagged_prefixes.withColumn("in_crowd", explode(flags_to_probe))
        remaining_pairs = self._verified(
            self._candidates(
                probes, flagged_prefixes, (*_CANDIDATE_JOIN_KEY, "in_crowd")
            )
        )
        return connected_components(
            union_by_name([duplicates, components.toDF("a", "b"), remaining_pairs]),
            self.scratch,
        )

    def _equal_sets(self) -> DataFrame:
        """Map each owner `b` of a duplicate single-slice set to that set's lowest owner `a`."""
        unsplit_sets = self._slices.filter(col("slices") == 1).select(
            col("owner").alias("b"), "items"
        )
        canonical_owners = unsplit_sets.groupBy("items").agg(F.min("b").alias("a"))
        return (
            lookup_join(unsplit_sets, canonical_owners, "items")
            .filter(col("a") < col("b"))
            .select("a", "b")
        )

    def _pivots(self, prefixes: DataFrame) -> DataFrame:
        """Select two pivot owners per hot item that are likely to be similar to many of its owners.

        One has the smallest set. The other is chosen by hash, so it likely belongs to the majority.
        """
        pivot_exprs = (
            min_by("owner", when(col("is_own_cut"), sort_key))
            for sort_key in (col("length"), xxhash64("owner", "item"))
        )
        return (
            prefixes.groupBy(*_CANDIDATE_JOIN_KEY)
            .agg(
                count("*").alias("holders"),
                array_compact(array(*pivot_exprs)).alias("pivots"),
            )
            .filter(col("holders") > self.tile_rows)
            .drop("holders")
        )

    def _cut(self, entries: DataFrame, min_size: int, slice_items: int) -> DataFrame:
        """Split each set into slices, with `items` sorted by ascending frequency.

        A pair is compared at the slice count, a power of two, that its larger set requires. Each
        set is therefore split for its own size, and again if its largest possible match needs more.
        """

        def slice_exponent(size: Column) -> Column:
            return greatest(ceil(log2(size / slice_items)), lit(0)).cast("int")

        size = col("size")
        max_match_size = size * self.threshold.denominator / self.threshold.numerator
        set_sizes = (
            entries.groupBy("owner")
            .agg(count("*").alias("size"))
            .filter(size >= min_size)
        )
        item_counts = entries.groupBy("item").agg(count("*").alias("holders"))
        return (
            lookup_join(lookup_join(entries, item_counts, "item"), set_sizes, "owner")
            .withColumn(
                "power",
                explode(sequence(slice_exponent(size), slice_exponent(max_match_size))),
            )
            .withColumn("slices", expr("shiftleft(1, power)"))
            .groupBy(
                "owner",
                "size",
                "slices",
                pmod(F.hash("item"), "slices").alias("slice"),
                (col("power") == slice_exponent(size)).alias("is_own_cut"),
            )
            .agg(
                sort_array(collect_list(struct("holders", "item")))["item"].alias(
                    "items"
                ),
                count("*").alias("length"),
                count_if(col("holders") == 1).alias("unshared"),
                *_signature(),
            )
        )

    def _prefixes(self) -> DataFrame:
        """Explode each slice into its prefix items; `rest` is the suffix length from that item on."""
        extended_suffix_length = col("rest") + self._spare("length")
        return (
            self._slices.select("*", posexplode("items").alias("place", "item"))
            .withColumn("rest", col("length") - col("place"))
            .filter(col("place") >= col("unshared"))
            .filter(
                _meets_threshold(extended_suffix_length, col("length"), self.threshold)
            )
            .select(
                "owner",
                "is_own_cut",
                "length",
                "rest",
                *_SIGNATURE_COLUMNS,
                *_CANDIDATE_JOIN_KEY,
            )
        )

    def _spare(self, length_col: str) -> Column:
        """Return the prefix extension length, which is always less than a similar pair's overlap."""
        extension_ratio = self.threshold * (1 - self.threshold) / 4
        return floor(col(length_col) * float(extension_ratio))

    def _candidates(
        self, probes: DataFrame, targets: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Join the prefixes in `probes` to shorter `targets` and return pairs that pass all filters."""
        overlap_ratio = self.threshold / (1 + self.threshold)
        extended_suffix_length = col("rest") + self._spare("length")
        prefix_index = targets.filter(
            _meets_threshold(extended_suffix_length, 2 * col("length"), overlap_ratio)
        )
        prefix_index = prefix_index.toDF(
            *(c if c in join_keys else f"other_{c}" for c in prefix_index.columns)
        )
        joined = fan_out(probes, prefix_index, join_keys, "other_owner", self.tile_rows)

        total_length = col("length") + col("other_length")
        extension = self._spare("other_length")
        hamming_distance = sum(
            bit_count(col(c).bitwiseXOR(col(f"other_{c}"))) for c in _SIGNATURE_COLUMNS
        )
        is_shorter = (col("other_length") < col("length")) | (
            (col("other_length") == col("length")) & (col("other_owner") < col("owner"))
        )
        candidates = (
            joined.filter(is_shorter & (col("is_own_cut") | col("other_is_own_cut")))
            .filter(
                _meets_threshold(
                    least("rest", "other_rest") + extension, total_length, overlap_ratio
                )
            )
            .filter(
                _meets_threshold(
                    total_length - hamming_distance, 2 * total_length, overlap_ratio
                )
            )
            .groupBy("owner", "other_owner", "slices", extension.alias("spare"))
            .count()
            .filter(col("count") > col("spare"))
        )
        return _normalize_pair_order(candidates, "owner", "other_owner")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct candidates whose exact similarity over all slices meets the threshold."""

        def select_slices(side: str) -> DataFrame:
            slices = self._slices.select("owner", "slices", "slice", "size", "items")
            return slices.toDF(side, "slices", "slice", f"size_{side}", f"items_{side}")

        with_a_slices = lookup_join(
            repartition_for_parallelism(candidates, "a", "b").distinct(),
            select_slices("a"),
            ["a", "slices"],
        )
        return (
            lookup_join(with_a_slices, select_slices("b"), ["b", "slices", "slice"])
            .groupBy("a", "b", (col("size_a") + col("size_b")).alias("both"))
            .agg(F.sum(F.size(array_intersect("items_a", "items_b"))).alias("shared"))
            .select("a", "b", "shared", (col("both") - col("shared")).alias("combined"))
            .filter(_meets_threshold(col("shared"), col("combined"), self.threshold))
        )


def _signature() -> list[Column]:
    bit_index = pmod(xxhash64("item"), lit(64 * len(_SIGNATURE_COLUMNS))).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    return [
        bit_xor(
            when(shiftright(bit_index, 6) == word_index, bit_mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _flag_dominant_component(
    prefixes: DataFrame, hot_items: DataFrame, components: DataFrame
) -> DataFrame:
    """Flag owners of `hot_items` as `in_crowd` if they are in the item's most common component."""
    with_roots = lookup_join(
        prefixes, components.toDF("owner", "root"), "owner", "left"
    )
    dominant_roots = (
        lookup_join(with_roots.dropna(subset="root"), hot_items, _CANDIDATE_JOIN_KEY)
        .groupBy(*_CANDIDATE_JOIN_KEY, "root")
        .count()
        .groupBy(*_CANDIDATE_JOIN_KEY)
        .agg(F.max(struct("count", "root"))["root"].alias("crowd"))
    )
    has_dominant = col("crowd").isNotNull()
    in_dominant = col("root").eqNullSafe(col("crowd"))
    flags = {
        "in_crowd": has_dominant & in_dominant,
        "is_outsider": has_dominant & ~in_dominant,
    }
    return (
        lookup_join(with_roots, dominant_roots, _CANDIDATE_JOIN_KEY, "left")
        .withColumns(flags)
        .drop("root", "crowd")
    )


def _normalize_pair_order(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    a = least(left_col, right_col)
    b = greatest(left_col, right_col)
    return pairs.select(a.alias("a"), b.alias("b"), "slices")


def _meets_threshold(value: Column, total: Column, threshold: Fraction) -> Column:
    """Check `value >= threshold * total` in integer arithmetic, so pairs at the threshold pass."""
    return value * threshold.denominator >= total * threshold.numerator
