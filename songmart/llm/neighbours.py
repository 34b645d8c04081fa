"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

Each vector is assigned to the posting list of its nearest centroid, and replicated to a few more if
it lies near a boundary. A query traverses the centroid graph, probes the lists that are almost as
close as the nearest one, and runs an exact search over their vectors.

A vector is ignored if it is null or all zeros, contains a null or non-finite value, has a null ID,
or does not have the most common dimensionality.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from songmart.llm.centroids import (
    CentroidGraph,
    blocks,
    paired_distances,
    approx_squared_distances,
)
from songmart.llm.tasks import Batches, map_batches
from songmart.storage.scratch import Scratch

# Approximate maximum number of queries, and of vectors, that a task compares at a time.
TILE_ROWS = 4096

# Target and minimum number of sampled vectors per centroid when fitting.
_SAMPLE_PER_LIST = 128
_MIN_SAMPLE_PER_LIST = 8

_PAIR_SCHEMA = "query_id long, vec_id long, score double"

# Candidate distance ratios for tuning, from probing almost no lists to probing all of them.
_DISTANCE_RATIOS = [1 + 0.005 * 1.15**step for step in range(100)]


@dataclass(frozen=True)
class VectorIndex:
    """Inverted index of `size` vectors, stored as `postings(vec_id, vector, lists)`.

    `graph` broadcasts the `CentroidGraph` of the posting lists, or None if there are no vectors.
    """

    postings: DataFrame
    size: int
    dimensions: int
    graph: Broadcast

    def search(
        self, queries: DataFrame, ratio: float, k: int = 10, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Find the `k` nearest neighbours of each row in `queries(vec_id, embedding)`.

        Returns `query_id`, `rank`, `vec_id` and `score`. A query probes the lists within `ratio`
        times the distance to its nearest centroid, and always enough lists to return `k` rows. It
        never matches its own ID. Ties go to the smaller ID, and duplicate rows count once. To
        handle skew, large or hot lists are tiled by both query and vector and spread across tasks.
        """
        spark, graph = queries.sparkSession, self.graph
        if not self.size:
            return _top_k_per_query(spark.createDataFrame([], _PAIR_SCHEMA), k)

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for block in blocks(len(batch), len(graph.value.centroids)):
                    probe_mask = graph.value.select(
                        _to_matrix(batch[block]), ratio, k + 1
                    )
                    yield _with_lists(
                        batch[block], probe_mask, np.nonzero(probe_mask)[1]
                    )

        def search_tile(query_rows: pa.Table, candidates: pa.Table) -> pa.Table:
            return _find_nearest_neighbours(query_rows, candidates, k)

        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )
        routed = Scratch(spark).keep(
            map_batches(valid_queries, route_queries, self.postings.schema)
        )
        query_rows = _explode_lists(routed)
        candidates = _explode_lists(self._contenders(k))
        query_tiles = _count_tiles(query_rows, count("*") / tile_rows, "across")
        distinct_vectors = approx_count_distinct(xxhash64("vector"))
        vector_tiles = _count_tiles(
            _explode_lists(self.postings), distinct_vectors / tile_rows, "down"
        )
        # Safe to broadcast: there is one row per list, and the number of lists is bounded.
        tile_counts = broadcast(
            Scratch(spark).keep(query_tiles.join(vector_tiles, "list"))
        )
        left = _group_by_tile(query_rows, tile_counts, "across", "down")
        right = _group_by_tile(candidates, tile_counts, "down", "across")
        return _top_k_per_query(
            left.cogroup(right).applyInArrow(search_tile, _PAIR_SCHEMA), k
        )

    def tune(
        self, k: int = 10, target_recall: float = 0.98, num_queries: int = 512
    ) -> tuple[float, float]:
        """Return the lowest distance ratio that reaches `target_recall`, and its holdout recall.

        Ground truth for up to `num_queries` sampled queries comes from a brute-force search over
        all vectors. Half of the queries select the ratio, and the other half measure its recall.
        """
        queries = _sample_vectors(self.postings, num_queries, self.size, seed=-1)
        ground_truth = self._brute_force(queries, k).select("query_id", "vec_id")
        neighbour_postings = self.postings.join(broadcast(ground_truth), "vec_id")
        true_neighbours = (
            neighbour_postings.select("query_id", "vec_id", "lists")
            .distinct()
            .collect()
        )

        def compute_recall(ratio: float, split: pa.Table) -> float:
            probe_mask = self.graph.value.select(_to_matrix(split), ratio, k + 1)
            probed = dict(zip(split["vec_id"].to_pylist(), probe_mask))
            return fmean(
                probed[query][lists].any()
                for query, _, lists in true_neighbours
                if query in probed
            )

        if len(queries) < 2 or not true_neighbours:
            return _DISTANCE_RATIOS[-1], 1.0
        tuning_set = queries[: len(queries) // 2]
        holdout_set = queries[len(queries) // 2 :]
        ratio_idx = bisect_left(
            _DISTANCE_RATIOS,
            target_recall,
            hi=len(_DISTANCE_RATIOS) - 1,
            key=partial(compute_recall, split=tuning_set),
        )
        return _DISTANCE_RATIOS[ratio_idx], compute_recall(
            _DISTANCE_RATIOS[ratio_idx], holdout_set
        )

    def _contenders(self, k: int) -> DataFrame:
        """Keep only the `k` + 1 smallest IDs of each group of identical vectors.

        Identical vectors tie for every query, so the rest can never be returned. Spark also applies
        this limit before the shuffle, so a heavily duplicated vector does not overload one task.
        """
        rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
        candidates = self.postings.withColumn("place", rank).filter(
            col("place") <= k + 1
        )
        return candidates.drop("place").distinct()

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        def search_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield from _find_nearest_neighbours(queries, batch, k).to_batches()

        return _top_k_per_query(
            map_batches(self.postings.drop("lists"), search_batches, _PAIR_SCHEMA), k
        )


def build_index(
    embeddings: DataFrame,
    max_replicas: int = 4,
    slack: float = 1.1,
    max_sample_bytes: int = 64 * 2**20,
    seed: int = 0,
) -> VectorIndex:
    """Index every row of `embeddings(vec_id, embedding)`; other columns are ignored.

    The number of posting lists is about the square root of the number of vectors. Centroids are
    fitted on a sample of at most `max_sample_bytes`, which also bounds the broadcast size. Each
    vector is then assigned to at most `max_replicas` lists; see `CentroidGraph.assign` for `slack`.
    """
    spark = embeddings.sparkSession
    valid_vectors = _filter_valid_vectors(embeddings)
    by_length = valid_vectors.groupBy(F.size("vector").alias("length"))
    length_counts = by_length.agg(count_distinct("vec_id").alias("size"))
    dimensions, num_vectors = length_counts.orderBy(desc("size"), "length").first() or (
        1,
        0,
    )
    vectors = valid_vectors.filter(F.size("vector") == dimensions)

    sample_size = min(
        math.isqrt(num_vectors) * _SAMPLE_PER_LIST, max_sample_bytes // (8 * dimensions)
    )
    sample = _sample_vectors(vectors, max(sample_size, 1), num_vectors, seed)
    num_lists = max(
        min(math.isqrt(num_vectors), len(sample) // _MIN_SAMPLE_PER_LIST), 1
    )
    fitted = (
        CentroidGraph.fit(np.unique(_to_matrix(sample), axis=0), num_lists, seed)
        if num_vectors
        else None
    )
    graph = spark.sparkContext.broadcast(fitted)

    def assign_lists(batches: Batches) -> Batches:
        for batch in batches:
            assignments = graph.value.assign(_to_matrix(batch), max_replicas, slack)
            yield _with_lists(batch, assignments >= 0, assignments[assignments >= 0])

    schema = vectors.withColumn("lists", lit(None).cast("array<int>")).schema
    postings = Scratch(spark).keep(map_batches(vectors, assign_lists, schema))
    return VectorIndex(postings, num_vectors, dimensions, graph)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("vector")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = embeddings.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, num_vectors: int, seed: int
) -> pa.Table:
    """Sample the `sample_size` vectors with the lowest ID hashes, prefiltering to limit sorting."""
    normalized_hash = (xxhash64("vec_id", lit(seed)) / 2.0**64 + 0.5).alias("draw")
    fraction = (1.1 * sample_size + 100) / max(num_vectors, 1)
    candidates = (
        vectors.select("vec_id", "vector", normalized_hash)
        .filter(col("draw") <= fraction)
        .distinct()
    )
    return candidates.toArrow().sort_by("draw").drop_columns("draw")[:sample_size]


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        len(rows), -1
    )


def _with_lists(
    batch: pa.RecordBatch, mask: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    """Add a `lists` column, giving each row one of `list_ids` per true value in its `mask` row."""
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return batch.append_column(
        "lists", pa.ListArray.from_arrays(offsets, list_ids.astype(np.int32))
    )


def _explode_lists(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "vector", explode("lists").alias("list"))


def _count_tiles(df: DataFrame, num_tiles: Column, output_col: str) -> DataFrame:
    return df.groupBy("list").agg(ceil(num_tiles).alias(output_col))


def _group_by_tile(
    df: DataFrame, tile_counts: DataFrame, hash_axis: str, replica_axis: str
) -> GroupedData:
    """Group rows by list and tile, hashed along `hash_axis` and replicated along `replica_axis`."""
    tiled = df.join(tile_counts, "list").select(
        "vec_id",
        "vector",
        "list",
        pmod(xxhash64("vec_id"), col(hash_axis)).alias(hash_axis),
        explode(sequence(lit(0), col(replica_axis) - 1)).alias(replica_axis),
    )
    return tiled.groupBy("list", "across", "down")


def _find_nearest_neighbours(
    query_rows: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the `k` nearest `candidates` for each query, excluding self-matches.

    A matrix multiplication prunes most candidates. Exact distances are computed for the rest.
    """
    query_ids = np.asarray(query_rows["vec_id"])
    vec_ids = np.asarray(candidates["vec_id"])
    results = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    if len(query_rows) and len(candidates):
        queries = _to_matrix(query_rows)
        vectors = _to_matrix(candidates)
        tolerance = 1e-12 * (
            np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
        )
        kth = min(k, len(vec_ids)) - 1
        for block in blocks(len(queries), len(vectors)):
            is_not_self = query_ids[block, None] != vec_ids
            sq_distances = np.where(
                is_not_self, approx_squared_distances(queries[block], vectors), np.inf
            )
            threshold = (
                np.partition(sq_distances, kth, axis=1)[:, kth] + tolerance[block]
            )
            rows, columns = np.nonzero(
                is_not_self & (sq_distances <= threshold[:, None])
            )
            distances = paired_distances(queries[block], rows, vectors, columns)
            order = np.lexsort((vec_ids[columns], distances, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            results.append(
                (
                    query_ids[block][rows[top_k]],
                    vec_ids[columns[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs per query, deduplicating pairs found in multiple lists."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    top_k = pairs.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()
