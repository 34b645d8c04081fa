"""Find 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m parts, and assign the parts thresholds of at least -1 that sum to d - m + 1.
Two fingerprints within distance d are then within the threshold on at least one part. Thresholds
are chosen per fingerprint, so each can avoid the parts on which it has a hot key.
See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).

A fingerprint with hot keys on every part falls back to a full-width lookup of each possible
neighbour. This bounds the work per fingerprint and avoids quadratic cost on skewed data.

Cost estimates affect performance only. The resulting pairs are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, floor, lit, log2, posexplode

from songmart.llm.tasks import Batches, map_batches
from songmart.operators.joins import fan_out
from songmart.storage.scratch import Scratch

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20

# Cost estimates track up to this many of the most frequent keys and use the average for the rest.
_MAX_COUNTED_KEYS = 100_000

_PROBES_PER_BATCH = 500_000


@dataclass(frozen=True)
class Part:
    """A subset of bit positions, with frequency statistics for its keys (masked fingerprints)."""

    bits: tuple[int, ...]
    crowded_keys: np.ndarray
    crowded_counts: np.ndarray
    usual_count: float

    def keys_near(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Return one row per fingerprint with all keys within `threshold` bits of its own key."""
        flip_masks = [
            _bit_mask(bits)
            for n in range(threshold + 1)
            for bits in combinations(self.bits, n)
        ]
        return (fingerprints & _bit_mask(self.bits))[:, None] ^ np.array(
            flip_masks, np.int64
        )

    def cost(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Estimate each fingerprint's cost as its candidate count plus the cost of its probes."""
        keys = self.keys_near(fingerprints, threshold)
        cost = np.full(len(keys), keys.shape[1] * (PROBE_COST + self.usual_count))
        if len(self.crowded_keys):
            indices = np.searchsorted(self.crowded_keys, keys).clip(
                max=len(self.crowded_keys) - 1
            )
            cost += (
                self.crowded_counts[indices] * (self.crowded_keys[indices] == keys)
            ).sum(axis=1)
        return cost


# A single part covering all bits, so every distinct fingerprint has a unique key.
FULL_WIDTH_PART = Part(
    tuple(range(FINGERPRINT_BITS)), np.empty(0, np.int64), np.empty(0, np.int64), 0
)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, parts: int | None = None
) -> DataFrame:
    """Find pairs `a` > `b` within `max_distance` bits in materialized, distinct `fingerprints(a)`.

    A pair may appear once per part. The number of `parts` defaults to the one with the lowest
    estimated cost, which means fewer, wider parts as the input grows. Hot keys are spread across
    multiple tasks, and candidates are verified inside the join.
    """
    count, cooccurrence = _bit_counts(fingerprints)
    bit_groups = group_bits(
        count, cooccurrence, parts or choose_part_count(count, max_distance)
    )
    part_stats = _collect_part_stats(
        _build_part_index(fingerprints, bit_groups), bit_groups, count
    )
    full_width_cost = PROBE_COST * _hamming_ball_size(FINGERPRINT_BITS, max_distance)
    is_skewed = any(part.crowded_counts.sum() > full_width_cost for part in part_stats)
    search_parts = [*part_stats, FULL_WIDTH_PART] if is_skewed else part_stats

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["a"].to_numpy()
            thresholds, cost = compute_thresholds(values, part_stats, max_distance)
            use_full_width = is_skewed & (cost > full_width_cost)
            thresholds[use_full_width] = -1
            thresholds_by_part = [
                *thresholds.T,
                np.where(use_full_width, max_distance, -1),
            ]
            for part_id, (part, part_thresholds) in enumerate(
                zip(search_parts, thresholds_by_part)
            ):
                yield from _probe_batches(values, part_thresholds, part, part_id)

    probes = map_batches(fingerprints, generate_probes, "part int, key long, a long")
    index = _build_part_index(fingerprints, [part.bits for part in search_parts])
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    candidates = fan_out(probes, index, ["part", "key"], "b")
    return candidates.filter((col("a") > col("b")) & (distance <= max_distance)).select(
        "a", "b"
    )


def choose_part_count(count: int, max_distance: int) -> int:
    """Return the cheapest number of equal parts for `count` uniformly distributed fingerprints."""

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        shares = np.array_split(np.arange(max_distance + 1), parts)
        num_probes = sum(_hamming_ball_size(width, len(share) - 1) for share in shares)
        return PROBE_COST * parts + num_probes * (PROBE_COST + count / 2**width)

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_bits(
    count: int, cooccurrence: np.ndarray, parts: int
) -> list[tuple[int, ...]]:
    """Split the bits into parts of equal width, putting correlated bits in the same part.

    `cooccurrence[i, j]` is how many of the `count` fingerprints have both bits set. Correlated bits
    have low selectivity, so grouping them in one part keeps the other parts selective.
    """
    joint_prob = cooccurrence / max(count, 1)
    bit_prob = np.diag(joint_prob)
    stddev = np.sqrt(bit_prob * (1 - bit_prob)).clip(min=1e-9)
    correlation = np.abs(joint_prob - np.outer(bit_prob, bit_prob)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), parts):
        group = []
        for _ in slots:
            total_correlation = correlation[
                np.ix_(unassigned, group or unassigned)
            ].sum(axis=1)
            group.append(unassigned.pop(total_correlation.argmax()))
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each fingerprint's cheapest thresholds and their cost by dynamic programming over parts.

    `costs[fingerprint, part, units]` is the cost of the threshold `units - 1`. A fingerprint's
    units must sum to the maximum for a single part, which is the distance plus one.
    """
    num_rows, parts, num_levels = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, parts):
        options = np.full((num_rows, num_levels, num_levels), np.inf)
        for units in range(num_levels):
            options[:, units:, units] = (
                min_costs[:, : num_levels - units] + costs[:, part, [units]]
            )
        choices.append(options.argmin(axis=2))
        min_costs = options.min(axis=2)
    remaining = np.full(num_rows, num_levels - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1, min_costs[:, -1]


def compute_thresholds(
    fingerprints: np.ndarray, parts: Sequence[Part], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's per-part thresholds (-1 means no probe) and total cost."""
    shares = np.array_split(np.arange(max_distance + 1), len(parts))
    even_split_cost = sum(
        part.cost(fingerprints, len(share) - 1) for part, share in zip(parts, shares)
    )
    costs = np.full((len(fingerprints), len(parts), max_distance + 2), np.inf)
    costs[:, :, 0] = 0
    for part_id, part in enumerate(parts):
        for threshold in range(max_distance + 1):
            # Skip the estimate where the probes alone cost more than evenly split thresholds.
            num_probes = _hamming_ball_size(len(part.bits), threshold)
            for rows in _split_into_batches(
                np.flatnonzero(num_probes * PROBE_COST <= even_split_cost), num_probes
            ):
                costs[rows, part_id, threshold + 1] = part.cost(
                    fingerprints[rows], threshold
                )
    return allocate_thresholds(costs)


def _bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the co-occurrence matrix of set bits."""

    def count_bits(batches: Batches) -> Batches:
        cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                batch["a"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ).astype(float)
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(FINGERPRINT_BITS**2), "count": cooccurrence.ravel()}
        )

    partial_counts = map_batches(fingerprints, count_bits, "cell long, count double")
    cooccurrence = np.zeros(FINGERPRINT_BITS**2)
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        cooccurrence[cell] = count
    return fingerprints.count(), cooccurrence.reshape(
        FINGERPRINT_BITS, FINGERPRINT_BITS
    )


def _collect_part_stats(
    index: DataFrame, bit_groups: Sequence[tuple[int, ...]], count: int
) -> list[Part]:
    """Collect hot keys in whole log2 count buckets, highest first, up to `_MAX_COUNTED_KEYS`."""
    with Scratch(index.sparkSession) as scratch:
        hot_keys = (
            index.groupBy("part", "key").count().filter(col("count") > PROBE_COST)
        )
        hot_keys, bucket = scratch.keep(hot_keys), floor(log2("count"))
        histogram = sorted(hot_keys.groupBy(bucket).count().collect(), reverse=True)
        running_totals = accumulate(num_keys for _, num_keys in histogram)
        top_buckets = [
            row[0]
            for row, total in zip(histogram, running_totals)
            if total <= _MAX_COUNTED_KEYS
        ]
        top_keys = hot_keys.filter(bucket.isin(top_buckets)).collect()
    part_ids, keys, counts = np.array(sorted(top_keys), np.int64).reshape(-1, 3).T
    return [
        Part(
            bits,
            keys[part_ids == part_id],
            counts[part_ids == part_id],
            count / 2 ** len(bits),
        )
        for part_id, bits in enumerate(bit_groups)
    ]


def _build_part_index(
    fingerprints: DataFrame, bit_groups: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Explode each fingerprint `b` into one row per `part`, with its join `key` for that part."""
    keys = array(
        *(col("a").bitwiseAND(lit(_bit_mask(bits)).cast("long")) for bits in bit_groups)
    )
    return fingerprints.select(
        posexplode(keys).alias("part", "key"), col("a").alias("b")
    )


def _probe_batches(
    values: np.ndarray, thresholds: np.ndarray, part: Part, part_id: int
) -> Batches:
    """Yield batches of the keys that `values` must probe on one part, given their `thresholds`."""
    for threshold in np.unique(thresholds[thresholds >= 0]):
        num_probes = _hamming_ball_size(len(part.bits), threshold)
        for chunk in _split_into_batches(values[thresholds == threshold], num_probes):
            keys = part.keys_near(chunk, threshold).ravel()
            part_ids = np.full(len(keys), part_id, np.int32)
            yield pa.record_batch(
                {"part": part_ids, "key": keys, "a": chunk.repeat(num_probes)}
            )


def _split_into_batches(values: np.ndarray, probes_per_value: int) -> list[np.ndarray]:
    batch_size = max(_PROBES_PER_BATCH // probes_per_value, 1)
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(comb(width, distance) for distance in range(threshold + 1))


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
