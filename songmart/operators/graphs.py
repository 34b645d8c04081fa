"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are checkpointed to shared scratch storage. This truncates the lineage, so
losing an executor only recomputes the steps since the last checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, when

from songmart.operators.frames import union_by_name
from songmart.operators.joins import lookup_join
from songmart.storage.scratch import Scratch

# Steps in the same plan reuse the shuffles of the entries, which dominate a random walk's cost.
_WALK_STEPS_PER_PLAN = 4


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` in `edges(a, b)` to its component's lowest id, `root`. Roots are omitted.

    Uses the large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations
    is logarithmic in the length of a chain.
    """
    directed_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    current_edges = scratch.keep(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = scratch.keep(_small_star(_large_star(current_edges)))
    return current_edges


def subtree_totals(
    nodes: DataFrame, value_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Sum `value_cols` over each node and its descendants in `nodes(node, parent, *value_cols)`.

    `parent` must be an existing node or null. Cycles are allowed; nodes on a cycle share totals.

    Pointer jumping doubles the distance covered in each iteration, so the state has one row per
    node rather than one per node-ancestor pair. After k iterations, a node's sums cover everything
    less than 2^k edges below it, `above` is the ancestor 2^k edges up, and `lowest` is the minimum
    id on the path to it.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    initial_state = scratch.keep(
        nodes.select(
            "node",
            col("parent").alias("above"),
            col("node").alias("lowest"),
            *value_cols
        )
    )
    state = initial_state
    for _ in range((initial_state.count() - 1).bit_length()):
        next_hops = state.select(
            col("node").alias("above"),
            col("above").alias("next_above"),
            col("lowest").alias("next_lowest"),
        )
        advanced_state = lookup_join(state, next_hops, "above", "left").withColumns(
            {"above": col("next_above"), "lowest": least("lowest", "next_lowest")}
        )
        propagated_sums = state.dropna(subset="above").select(
            col("above").alias("node"), *value_cols
        )
        state = scratch.keep(
            union_by_name([advanced_state, propagated_sums])
            .groupBy("node")
            .agg(
                F.max("above").alias("above"),
                F.max("lowest").alias("lowest"),
                *sum_exprs
            )
        )

    # Any path that has not terminated has entered a cycle, which is identified by its lowest id.
    cycle_ids = state.select(col("node").alias("above"), col("lowest").alias("loop"))
    cyclic_paths = lookup_join(state.select("node", "above"), cycle_ids, "above")
    cycle_sums = (
        cyclic_paths.join(initial_state.select("node", *value_cols), "node")
        .groupBy("loop")
        .agg(*sum_exprs)
    )
    cycle_nodes = cyclic_paths.select(col("above").alias("node"), "loop").distinct()
    totals = [
        state.join(cycle_nodes, "node", "left_anti"),
        lookup_join(cycle_nodes, cycle_sums, "loop"),
    ]
    return union_by_name(totals).select("node", *value_cols)


def walk_scores(
    entries: DataFrame, steps: int, restart_prob: float, scratch: Scratch
) -> DataFrame:
    """Compute each item's `degree` and random walk `score` from distinct `entries(group, item)`.

    In each step, every item splits its score among its groups, and every group splits what it
    receives among its items. A `restart_prob` fraction of the total is spread uniformly instead.
    """
    entries = scratch.keep(entries)
    degrees = scratch.keep(entries.groupBy("item").agg(count("*").alias("degree")))
    uniform_score = 1 / max(degrees.count(), 1)
    scores = degrees.withColumn("score", lit(uniform_score))
    score_expr = restart_prob * uniform_score + (1 - restart_prob) * F.sum("share")
    for step in range(1, steps + 1):
        item_contribs = scores.select(
            "item", (col("score") / col("degree")).alias("share")
        )
        group_contribs = (
            lookup_join(entries, item_contribs, "item")
            .groupBy("group")
            .agg(avg("share").alias("share"))
        )
        incoming_contribs = lookup_join(entries, group_contribs, "group").groupBy(
            "item"
        )
        scores = incoming_contribs.agg(
            count("*").alias("degree"), score_expr.alias("score")
        )
        if step % _WALK_STEPS_PER_PLAN == 0:
            scores = scratch.keep(scores)
    return scores


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the lowest neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has a single root and no root has a root of its own."""
    endpoints = union_by_name(
        [edges.select("node"), edges.select(col("root").alias("node")).distinct()]
    )
    return endpoints.groupBy("node").count().filter(col("count") > 1).isEmpty()
