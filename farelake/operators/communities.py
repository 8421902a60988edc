"""Modularity optimization on a weighted graph by moving nodes and merging communities.

These are the two phases of the Louvain method (Blondel et al., 2008). Node moves are computed in
parallel and can cancel each other out, so a batch is accepted only if modularity increases.
Only community-level weights are collected to the driver, and no step adds a community.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.sizing import broadcast_if_small
from farelake.sources.scratch import materialize, materialize_with_metrics

MAX_COMMUNITIES = 1000


@dataclass(frozen=True)
class _Partition:
    """The `community` label of each `node`, and the total edge weight per pair of communities."""

    labels: DataFrame
    between: Counter

    @property
    def volumes(self) -> Counter:
        volumes: Counter = Counter()
        for (community, _), weight in self.between.items():
            volumes[community] += weight
        return volumes

    @property
    def modularity(self) -> float:
        total_weight = self.between.total()
        return sum(
            self.between[community, community] / total_weight
            - (volume / total_weight) ** 2
            for community, volume in sorted(self.volumes.items())
        )


def refine_communities(
    edges: DataFrame, initial_labels: DataFrame, min_gain: float = 0.001
) -> DataFrame:
    """Refine communities until no single node move or merge gains more than `min_gain`.

    `edges` has `src`, `dst` and `weight`, with both directions of each edge and no self-loops.
    `initial_labels` assigns each `node` a `community`, using at most `MAX_COMMUNITIES` distinct
    labels. Modularity never decreases.
    """
    partition = _evaluate_partition(
        edges, materialize(initial_labels.select("node", "community"))
    )
    while partition.between and (
        improved := _move_nodes(edges, partition, min_gain)
        or _merge_communities(partition, min_gain)
    ):
        partition = improved
    return partition.labels


def _with_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each edge's source community as `own` and its target community as `other`."""
    labels = broadcast_if_small(labels)
    return edges.join(labels.toDF("src", "own"), "src").join(
        labels.toDF("dst", "other"), "dst"
    )


def _evaluate_partition(edges: DataFrame, labels: DataFrame) -> _Partition:
    pair_weights = (
        _with_communities(edges, labels).groupBy("own", "other").agg(F.sum("weight"))
    )
    rows = pair_weights.take(MAX_COMMUNITIES**2 + 1)
    if len(rows) > MAX_COMMUNITIES**2:
        raise ValueError(f"start from at most {MAX_COMMUNITIES} communities")
    return _Partition(
        labels, Counter({(src, dst): weight for src, dst, weight in rows})
    )


def _map_literal(entries: dict[int, int]) -> str:
    return f"map({', '.join(f'{key}L, {value}L' for key, value in entries.items())})"


def _move_nodes(
    edges: DataFrame, partition: _Partition, min_gain: float
) -> _Partition | None:
    """Move all nodes to their best community, falling back to half, then the best single move."""
    total_weight = partition.between.total()
    volume_map = _map_literal(partition.volumes)
    target_volume = f"{volume_map}[other] - if(other = own, degree, 0)"
    baseline = f"own_weight - degree * ({volume_map}[own] - degree) / {total_weight}"
    gain_expr = f"2 * (weight - degree * ({target_volume}) / {total_weight} - ({baseline})) / {total_weight}"
    node_window = Window.partitionBy("src")
    moves, metrics = materialize_with_metrics(
        _with_communities(edges, partition.labels)
        .groupBy("src", "own", "other")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .withColumn("degree", F.sum("weight").over(node_window))
        .withColumn(
            "own_weight", F.expr("sum(if(other = own, weight, 0))").over(node_window)
        )
        .withColumn("gain", F.expr(gain_expr))
        .groupBy("src", "own")
        .agg(F.expr("max(struct(gain, src as node, other)) as move"))
        .select("own", "move.*"),
        best=F.expr("max(gain)"),
        best_node=F.expr("max(struct(gain, node)).node"),
    )
    move_filters = ["true", "xxhash64(node, other) > 0"]
    if metrics["best"] > min_gain:
        move_filters.append(f"node = {metrics['best_node']}")
    for move_filter in move_filters:
        labels = moves.selectExpr(
            "node", f"if(gain > 0 and {move_filter}, other, own) as community"
        )
        candidate = _evaluate_partition(edges, labels)
        if candidate.modularity > partition.modularity + min_gain:
            return candidate
    return None


def _merge_communities(partition: _Partition, min_gain: float) -> _Partition | None:
    """Greedily merge the best pair of communities while the modularity gain exceeds `min_gain`."""
    merged, label_map = partition, {
        community: community for community in partition.volumes
    }
    while True:
        total_weight, volumes = merged.between.total(), merged.volumes
        gains = [
            (
                2
                * (weight - volumes[target] * volumes[source] / total_weight)
                / total_weight,
                target,
                source,
            )
            for (target, source), weight in merged.between.items()
            if target < source
        ]
        gain, target, source = max(gains, default=(0, None, None))
        if gain <= min_gain:
            return None if merged is partition else merged
        label_map = {
            original: target if label == source else label
            for original, label in label_map.items()
        }
        pair_weights: Counter = Counter()
        for (src, dst), weight in partition.between.items():
            pair_weights[label_map[src], label_map[dst]] += weight
        labels = partition.labels.selectExpr(
            "node", f"{_map_literal(label_map)}[community] as community"
        )
        merged = _Partition(labels, pair_weights)
