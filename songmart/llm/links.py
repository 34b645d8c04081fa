"""Sparsify a graph's edges within each partition, before any shuffle."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from songmart.llm.tasks import Batches, map_batches

_MAX_BUFFERED_BATCHES = 100


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce `edges(a, b)` to fewer edges and shorter paths, preserving connected components.

    Each task rewrites its local components as star graphs, so near-duplicates with hundreds of
    edges each keep only a few.
    """

    def sparsify_partition(batches: Batches) -> Batches:
        while buffer := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            table = pa.Table.from_batches(buffer)
            nodes, roots = _find_local_components(
                np.stack([table["a"].to_numpy(), table["b"].to_numpy()])
            )
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    return map_batches(edges, sparsify_partition, "a long, b long")


def _find_local_components(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the 2 x N `endpoints` and the smallest node in each one's component."""
    nodes, node_idx = np.unique(endpoints.ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    while True:
        low, high = np.sort(parent[node_idx].reshape(2, -1), axis=0)
        if (low == high).all():
            return nodes, nodes[parent]
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
