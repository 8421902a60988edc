"""Iterative graph algorithms over edge DataFrames with `src` and `dst` columns.

Each pass is materialized to the shared scratch directory, so lineage stays short and a lost
executor costs at most one pass. The same write collects the convergence metrics, and the previous
pass's output is then deleted.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.ordering import map_sorted_chunks
from farelake.operators.sizing import is_broadcastable
from farelake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_iteration,
    persisted,
    release,
)

STEPS_PER_PASS = 8

_HUB_NODE_ID = -1


def _partition_by_target(edges: DataFrame) -> AbstractContextManager[DataFrame]:
    """Persist the edges partitioned by `dst`, so each step aggregates messages without a shuffle."""
    return persisted(
        edges.repartition(edges.sparkSession.sparkContext.defaultParallelism, "dst")
    )


def _choose_join_hint(nodes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return the join hint for per-node DataFrames: broadcast if materialized `nodes` is small."""
    return F.broadcast if is_broadcastable(nodes) else lambda df: df


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each `node` with its `out_weight`, `in_weight` and PageRank `score`; scores sum to 1.

    Edges must have a `weight`, and node ids must be non-negative. Iteration stops when the largest
    relative score change in a step is at most `tolerance`.

    Self-loops would slow convergence, so they are excluded from the random walk and the final
    scores are rescaled to account for them.
    """
    nodes, node_metrics = materialize_with_metrics(
        _compute_node_weights(edges, damping), nodes=F.count("*")
    )
    uniform_prob = 1 / max(node_metrics["nodes"], 1)
    join_hint = _choose_join_hint(nodes)
    step_aggs = [F.expr("sum(score * share)"), F.expr("max(if(src = dst, score, 0))")]
    max_change = F.expr("max(abs(score - before) / score)")
    scores = materialize(
        nodes.selectExpr("node", f"{uniform_prob}D as score", "0D as before")
    )
    residual = 1.0
    with _partition_by_target(
        materialize(_build_transitions(edges, nodes, damping, uniform_prob))
    ) as transitions:
        while residual > tolerance:
            next_scores = scores
            for _ in range(STEPS_PER_PASS):
                messages = transitions.join(
                    join_hint(next_scores.toDF("src", "score", "before")), "src"
                )
                next_scores = (
                    messages.groupBy("dst")
                    .agg(*step_aggs)
                    .toDF("node", "score", "before")
                )
            scores, metrics = materialize_iteration(
                scores, next_scores, change=max_change
            )
            residual = metrics["change"] or 0.0
    rescaled = nodes.join(scores, "node").withColumn("score", F.expr("score / leaves"))
    total_score = rescaled.agg(F.sum("score")).scalar()
    return rescaled.select(
        "node", "out_weight", "in_weight", (F.col("score") / total_score).alias("score")
    )


def _compute_node_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Return each `node` with its `out_weight`, `in_weight` and exit probability (`leaves`)."""
    src_struct = "struct(src as node, weight as sent, 0L as received)"
    dst_struct = "struct(dst as node, 0L as sent, weight as received)"
    self_loop_share = "sum(if(is_loop, sent, 0)) / greatest(sum(sent), 1)"
    return (
        edges.selectExpr(
            "src = dst as is_loop", f"inline(array({src_struct}, {dst_struct}))"
        )
        .groupBy("node")
        .agg(
            F.expr("sum(sent) as out_weight"),
            F.expr("sum(received) as in_weight"),
            F.expr(f"1 - {damping}D * {self_loop_share} as leaves"),
        )
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition probability (`share`) from each `src` to each `dst`.

    Teleportation is routed through a virtual hub node, which makes each step a single join and sum.
    """
    edge_transitions = (
        edges.filter("src <> dst")
        .join(_choose_join_hint(nodes)(nodes.withColumnRenamed("node", "src")), "src")
        .selectExpr("src", "dst", f"{damping}D * weight / out_weight / leaves as share")
    )
    to_hub = nodes.selectExpr(
        "node", f"{_HUB_NODE_ID}L", f"if(out_weight = 0, 1, {1 - damping}D) / leaves"
    )
    # The hub retains half of its score; otherwise a graph of dangling nodes would oscillate forever.
    from_hub = nodes.selectExpr(f"{_HUB_NODE_ID}L", "node", f"{uniform_prob}D / 2")
    hub_self_loop = nodes.sparkSession.sql(
        f"select {_HUB_NODE_ID}L, {_HUB_NODE_ID}L, 0.5D"
    )
    # Zero-weight self-loops give each node access to its previous score.
    self_loops = nodes.selectExpr("node", "node", "0D")
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .union(self_loops)
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins`, its minimum `cost` and fewest `hops` at that cost.

    Edges must have a positive integer `cost`. Every step relaxes all edges (Bellman-Ford); the
    search ends after a step that improves no path.
    """
    endpoints = edges.selectExpr("dst as node").union(origins.select("node"))
    nodes = materialize(endpoints.distinct())
    transitions = edges.selectExpr(
        "src", "dst", "cost as move_cost", "1 as move_hops"
    ).union(nodes.selectExpr("node", "node", "0L", "0"))
    join_hint = _choose_join_hint(nodes)
    # The zero-cost self-loop wins ties, so `moved` is 1 only where the step found a better path.
    best_path = F.expr(
        "min(struct(cost + move_cost, hops + move_hops, move_hops)) as best"
    )
    distances = materialize(
        origins.selectExpr("node", "0L as cost", "0 as hops", "1 as moved")
    )
    improved_count = 1
    with _partition_by_target(transitions) as transitions:
        while improved_count:
            next_distances = distances
            for _ in range(STEPS_PER_PASS // 2):
                candidates = transitions.join(
                    join_hint(next_distances.withColumnRenamed("node", "src")), "src"
                )
                best_candidates = (
                    candidates.groupBy("dst").agg(best_path).select("dst", "best.*")
                )
                next_distances = best_candidates.toDF("node", "cost", "hops", "moved")
            distances, metrics = materialize_iteration(
                distances, next_distances, improved=F.sum("moved")
            )
            improved_count = metrics["improved"]
    return distances.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node id it is connected to.

    Edges must be given in both directions, with a self-loop on every node. Each pass propagates
    a node's label to its neighbours and to their labels, then follows label pointers twice so that
    long chains converge in few passes.
    """
    edges = materialize(edges)
    labels = edges.groupBy(F.col("dst").alias("node")).agg(
        F.min("src").alias("component")
    )
    label_sum = F.expr("sum(cast(component as decimal(28,0)))")
    labels, previous_metrics = materialize_with_metrics(labels, total=label_sum)
    join_hint = _choose_join_hint(labels)
    while True:
        # Materialize so that Spark can split a giant component's skewed key in the joins below.
        propagated, metrics = materialize_iteration(
            labels,
            edges.join(join_hint(labels.toDF("src", "component")), "src")
            .join(join_hint(labels.toDF("dst", "held")), "dst")
            .selectExpr("explode(array(dst, held)) as node", "component")
            .groupBy("node")
            .agg(F.min("component").alias("component")),
            total=label_sum,
        )
        if metrics == previous_metrics:
            release(edges)
            return propagated
        compressed = propagated
        label_lookup = join_hint(propagated.toDF("via", "component"))
        for _ in range(2):
            compressed = (
                compressed.toDF("node", "via").join(label_lookup, "via").drop("via")
            )
        labels, previous_metrics = materialize_iteration(
            propagated, compressed, total=label_sum
        )


def find_chain_heads(links: DataFrame) -> DataFrame:
    """Return the chain `head` of each `node` that has a `parent`. Chains must be acyclic.

    Chains are first resolved locally, within chunks of consecutive nodes. Only the nodes where a
    chain enters a chunk need distributed passes; there are few if linked nodes have nearby ids.
    """
    parent_links = links.filter("parent is not null").selectExpr(
        "bigint(node)", "bigint(parent)"
    )
    schema = "node bigint, head bigint, settled boolean"
    local_heads = materialize(
        map_sorted_chunks(
            parent_links, {"node": F.col("node")}, _resolve_chains_in_chunk, schema
        )
    )
    unresolved = local_heads.filter("not settled")
    entry_nodes = local_heads.join(
        unresolved.selectExpr("head as node").distinct(), "node", "semi"
    )
    cross_chunk_heads = unresolved.join(
        _resolve_by_pointer_jumping(entry_nodes).toDF("head", "last"), "head", "left"
    )
    resolved = local_heads.filter("settled").drop("settled")
    return resolved.union(cross_chunk_heads.selectExpr("node", "coalesce(last, head)"))


def _resolve_chains_in_chunk(links: pa.Table) -> pa.Table:
    """Find each node's first ancestor that is not in this chunk.

    If that ancestor's id is within the chunk's range, it has no parent and the node is `settled`.
    """
    nodes = links["node"].to_numpy()
    parents = links["parent"].to_numpy()
    parent_indices = np.minimum(np.searchsorted(nodes, parents), len(nodes) - 1)
    pointers = np.where(
        nodes[parent_indices] == parents, parent_indices, np.arange(len(nodes))
    )
    for _ in range(len(nodes).bit_length()):
        pointers = pointers[pointers]
    heads = parents[pointers]
    is_resolved = (nodes[0] < heads) & (heads < nodes[-1])
    return pa.table({"node": nodes, "head": heads, "settled": is_resolved})


def _resolve_by_pointer_jumping(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its final `head` by pointer jumping.

    Every pass doubles the distance covered, and only unresolved nodes take part in the next.
    """
    pointers = materialize(pointers)
    unresolved_count = 1
    while unresolved_count:
        head_lookup = pointers.toDF("head", "next_head", "next_settled")
        next_pointers = (
            pointers.filter("not settled")
            .join(head_lookup, "head", "left")
            .selectExpr(
                "node", "coalesce(next_head, head)", "coalesce(next_settled, true)"
            )
        )
        pointers, metrics = materialize_iteration(
            pointers,
            pointers.filter("settled").union(next_pointers),
            unsettled=F.expr("count_if(not settled)"),
        )
        unresolved_count = metrics["unsettled"]
    return pointers.drop("settled")
