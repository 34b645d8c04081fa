"""Mix sources into a curriculum whose weights change as training goes from position 0 to 1.

The integral of a source's weight schedule is its cumulative demand. Documents are sampled in a
fixed random order to meet that demand, starting a new epoch when the source is exhausted. A
document's position is the point at which cumulative demand reaches the document's midpoint.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from songmart.llm.columns import total, unwrap_rows, wrap_rows
from songmart.operators.frames import get_shuffle_partitions
from songmart.operators.joins import lookup_join
from songmart.operators.numbering import add_row_numbers
from songmart.storage.scratch import Scratch


@dataclass(frozen=True)
class Mix:
    """The training positions at which each document is sampled."""

    _placed: DataFrame

    def plan(self) -> DataFrame:
        """Return every row once, ordered by first position, with unsampled rows last.

        Adds the row's `size`, its source's `source_size` and `target`, its `positions`, and
        `taken`, the total size sampled across those positions.
        """
        ordered = self._placed.orderBy(get("positions", 0).asc_nulls_last(), "draw")
        return unwrap_rows(
            ordered, "size", "source_size", "target", "taken", "positions"
        )

    def in_training_order(self) -> DataFrame:
        """Return each original row once per position, range-partitioned and sorted by position."""
        samples = self._placed.select(
            "row", "draw", explode("positions").alias("position")
        )
        return unwrap_rows(samples.orderBy("position", "draw"))


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mix:
    """Mix `docs(doc_id, source)` by `schedules(source, schedule)`, which has one row per source.

    A schedule is an array of two or more weights at evenly spaced positions, linearly interpolated.
    The budget, `volume` times the total `size` of all documents, is allocated to sources in
    proportion to the integrals of their schedules. Each target is capped at `max_epochs` times the
    source's size; the excess is redistributed to the other sources by weight. Documents are never
    split, so a source ends within half a document of its target. The result depends on `seed` but
    not on the input partitioning.

    Each source is split into many buckets so that its running sum is not computed in a single task.

    A null source is treated as its own source. Sources without a schedule are not sampled. A null
    size counts as 0, and zero-size rows are never sampled. Duplicate rows count as separate
    documents. Other columns pass through.
    """
    doc_hash = xxhash64("doc_id", lit(seed))
    bucket_bits = (4 * get_shuffle_partitions(docs)).bit_length()
    bucketed = wrap_rows(
        docs,
        source=_source_key(),
        size=coalesce(size.cast("long"), lit(0)),
        draw=doc_hash,
        bucket=shiftright(doc_hash, 64 - bucket_bits),
    )
    scratch = Scratch(docs.sparkSession)
    bucket_sizes = scratch.keep(
        bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    )
    sources = _with_targets(
        scratch.keep(_summarize_sources(bucket_sizes, schedules)), volume, max_epochs
    )

    bucket_offset = F.sum("held").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("held")
    offsets = bucket_sizes.select(
        "source", "bucket", bucket_offset.alias("offset")
    ).join(sources, "source")
    bucket_window = Window.partitionBy("source", "bucket").orderBy("draw", "size")
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("offset") + running_size - col("size") / 2
    enriched = lookup_join(bucketed, offsets, ["source", "bucket"], "left").withColumn(
        "middle", midpoint
    )

    epochs = range(math.ceil(max_epochs))
    demands = array(*(col("middle") + epoch * col("source_size") for epoch in epochs))
    sampled_demands = F.filter(
        demands, lambda demand: (col("size") > 0) & (demand < col("target"))
    )
    positions = transform(
        sampled_demands, lambda demand: _inverse_cdf(demand / col("target"))
    )
    sampled_size = F.size(sampled_demands) * col("size")
    return Mix(enriched.withColumns({"positions": positions, "taken": sampled_size}))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources of `docs`, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sort_order = [asc_nulls_last("source")]
    numbered = add_row_numbers(
        sources, sort_order, "turn", Scratch(docs.sparkSession), first=0
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_idx = (col("turn") % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_idx].alias("schedule"))


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source")


def _summarize_sources(bucket_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's `source_size`, `schedule` and cumulative `areas` under the schedule."""
    source_sizes = bucket_sizes.groupBy("source").agg(
        F.sum("held").alias("source_size")
    )
    validated = schedules.select(
        _source_key().alias("source"), _validated_schedule().alias("schedule")
    )
    return source_sizes.join(
        validated.withColumn("areas", _cumulative_areas()), "source", "left"
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Allocate `target` sizes by weight, redistributing excess until no more sources hit a cap."""
    weight = coalesce(element_at("areas", -1) / (F.size("areas") - 1), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale, next_scale = -math.inf, 0.0
    while next_scale is not None and next_scale > scale:
        scale = next_scale
        is_capped = weight * scale >= cap
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
    return sources.withColumn("target", least(cap, weight * scale))


def _validated_schedule() -> Column:
    schedule = col("schedule").cast("array<double>")
    is_valid = (F.size(schedule) >= 2) & forall(
        schedule, lambda w: (w >= 0) & (w < math.inf)
    )
    error = raise_error(
        "A schedule needs two or more finite weights, none of them negative"
    )
    return when(is_valid, schedule).otherwise(error)


def _cumulative_areas() -> Column:
    """Integrate the schedule up to each knot, using the trapezoidal rule with unit spacing."""
    schedule = col("schedule")

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        return (
            total(F.slice(schedule, 1, knot + 1), lit(0.0)) - (schedule[0] + weight) / 2
        )

    return transform(schedule, integrate_to_knot)


def _inverse_cdf(fraction: Column) -> Column:
    """Return the position at which a source's cumulative demand reaches `fraction` of its target.

    The weight is linear between knots, so the demand is quadratic and has a closed-form inverse.
    """
    schedule = col("schedule")
    areas = col("areas")
    target_area = fraction * element_at(areas, -1)
    knot = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[knot]
    weight = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    interpolated_weight = sqrt(
        greatest(weight * weight + 2 * slope * residual, lit(0.0))
    )
    return (knot + 2 * residual / (weight + interpolated_weight)) / (F.size(areas) - 1)
