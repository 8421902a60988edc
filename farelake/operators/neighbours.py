"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Space is partitioned into regions with equal numbers of reference points, however skewed the data.
Each query searches its own region first. That bounds the distance to its true neighbours, so only
the other regions within that bound are searched. Each task splits its region into leaves likewise.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.sizing import broadcast_if_small
from farelake.sources.scratch import materialize, materialize_with_metrics
from farelake.sources.shipping import ship_library

REGION_POINTS = 100_000
# Approximate cap on the number of points sampled to fit the regions.
MAX_SAMPLE = 2_000_000
# A region with more queries than this is salted across several tasks.
LANE_QUERIES = 20_000

_SAMPLE_PER_REGION = 200
_PAIR_BATCH_SIZE = 4096
# Summing squares in a different order changes the result by far less than this factor.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9
_NEIGHBOURS_SCHEMA = (
    "point array<double>, nearest array<struct<squared: double, label: bigint>>"
)


class SplitTree(NamedTuple):
    """A balanced k-d tree, stored as the split axis and split value of each node, level by level."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls, points: np.ndarray, max_leaves: int
    ) -> tuple["SplitTree", list[np.ndarray]]:
        """Return a tree with at most `max_leaves` leaves, and the point indices in each leaf.

        Points equal to a split value may fall on either side.
        """
        levels, nodes = [], [np.arange(len(points))]
        while 2 * len(nodes) <= min(max_leaves, len(points)):
            axes, splits, children = [], [], []
            for indices in nodes:
                axes.append(points[indices].std(axis=0).argmax())
                sorted_indices = indices[np.argsort(points[indices, axes[-1]])]
                children += np.array_split(sorted_indices, 2)
                splits.append(points[children[-1][0], axes[-1]])
            levels.append((np.array(axes), np.array(splits)))
            nodes = children
        return cls(levels), nodes

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for axes, splits in self.levels:
            nodes = 2 * nodes + (points[rows, axes[nodes]] >= splits[nodes])
        return nodes

    def leaves_near(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point indices, leaf ids) for the leaves within each point's squared distance bound.

        An outlier can match every leaf, so the pairs are yielded in batches of bounded size.
        The caller may tighten `bounds` between batches.
        """
        rows, nodes = np.arange(len(points)), np.zeros(len(points), np.int64)
        stack = [(0, rows, nodes, np.zeros_like(points))]
        while stack:
            depth, rows, nodes, offsets = stack.pop()
            if len(rows) > _PAIR_BATCH_SIZE:
                halves = slice(len(rows) // 2, None), slice(len(rows) // 2)
                stack += [
                    (depth, rows[half], nodes[half], offsets[half]) for half in halves
                ]
            elif depth == len(self.levels):
                yield rows, nodes
            else:
                axes, splits = self.levels[depth]
                split_offsets = points[rows, axes[nodes]] - splits[nodes]
                far_offsets = offsets.copy()
                far_offsets[np.arange(len(rows)), axes[nodes]] = split_offsets
                visit_far = _may_be_within(far_offsets, bounds[rows])
                nodes = 2 * nodes + (split_offsets >= 0)
                rows, nodes = np.append(rows, rows[visit_far]), np.append(
                    nodes, nodes[visit_far] ^ 1
                )
                stack.append(
                    (
                        depth + 1,
                        rows,
                        nodes,
                        np.vstack([offsets, far_offsets[visit_far]]),
                    )
                )


def nearest_neighbours(
    queries: DataFrame,
    references: DataFrame,
    count: int,
    region_points: int = REGION_POINTS,
) -> DataFrame:
    """Return each distinct query `point` with its `nearest` reference rows, closest first.

    Points are arrays of doubles. Each neighbour has a `squared` distance and an integer `label`;
    ties go to the lower label. The result is empty if `references` is empty.
    """
    ship_library(queries.sparkSession)
    # Spark applies this limit within each task first, so heavily duplicated points cause no skew.
    label_rank = F.row_number().over(Window.partitionBy("point").orderBy("label"))
    references, metrics = materialize_with_metrics(
        references.withColumn("place", label_rank)
        .filter(F.col("place") <= count)
        .select("point", "label"),
        rows=F.count("*"),
    )
    region_tree = _fit_regions(references, metrics["rows"], region_points)

    @F.arrow_udf("bigint")
    def find_region(points: pa.Array) -> pa.Array:
        return pa.array(region_tree.leaf_of(_to_matrix(points)))

    def expand_to_nearby_regions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["point"])
            local_regions = region_tree.leaf_of(points)
            for rows, region_ids in region_tree.leaves_near(
                points, batch["bound"].to_numpy()
            ):
                is_other = region_ids != local_regions[rows]
                yield batch.take(rows[is_other]).append_column(
                    "region", pa.array(region_ids[is_other])
                )

    references = references.withColumn("region", find_region("point"))
    distinct_queries = (
        queries.select("point").distinct().withColumn("bound", F.lit(math.inf))
    )
    local_matches = materialize(
        _search_regions(
            distinct_queries.withColumn("region", find_region("point")),
            references,
            count,
        )
    )
    bound = F.coalesce(F.get("nearest.squared", count - 1), F.lit(math.inf)).alias(
        "bound"
    )
    cross_region_queries = local_matches.select("point", bound).mapInArrow(
        expand_to_nearby_regions, "point array<double>, bound double, region bigint"
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, count)
    candidates = local_matches.union(
        _search_regions(cross_region_queries, references, count)
    ).filter("size(nearest) > 0")
    return candidates.groupBy("point").agg(top_k.alias("nearest"))


def _fit_regions(references: DataFrame, rows: int, region_points: int) -> SplitTree:
    region_count = rows // region_points
    if region_count < 2:
        return SplitTree([])
    fraction = min(region_count * _SAMPLE_PER_REGION, MAX_SAMPLE, rows) / rows
    return SplitTree.fit(
        _to_matrix(references.sample(fraction, seed=0).toArrow()["point"]), region_count
    )[0]


def _search_regions(queries: DataFrame, references: DataFrame, count: int) -> DataFrame:
    """Find each query's `nearest` rows within its `region` and its squared distance `bound`."""
    queries = materialize(queries)
    salt_counts = queries.groupBy("region").agg(
        F.ceil(F.count("*") / LANE_QUERIES).alias("lanes")
    )
    salt_lookup = broadcast_if_small(materialize(salt_counts))
    salted_queries = queries.join(salt_lookup, "region").selectExpr(
        "*", "pmod(xxhash64(point), lanes) as lane"
    )
    all_salts = "explode(sequence(0L, lanes - 1)) as lane"
    replicated_references = references.join(salt_lookup, "region").selectExpr(
        "*", all_salts
    )

    def search_group(asked: pa.Table, reference_table: pa.Table) -> pa.Table:
        return _search_region(asked, reference_table, count)

    left, right = (
        df.drop("lanes").groupBy("region", "lane")
        for df in (salted_queries, replicated_references)
    )
    return left.cogroup(right).applyInArrow(search_group, _NEIGHBOURS_SCHEMA)


def _search_region(asked: pa.Table, reference_table: pa.Table, count: int) -> pa.Table:
    top_k = _TopKNeighbours(asked["bound"].to_numpy(), count)
    if len(asked) and len(reference_table):
        queries = _to_matrix(asked["point"])
        bounds = top_k.limits
        points = _to_matrix(reference_table["point"])
        labels = reference_table["label"].to_numpy()
        tree, leaves = SplitTree.fit(points, len(points) // (2 * count))
        # Leaf sizes differ by at most one. Pad the smaller leaves with a point at infinity.
        point_indices = np.array(
            [np.append(leaf, len(points))[: len(leaves[0])] for leaf in leaves]
        )
        leaf_points = np.vstack([points, np.full(points.shape[1], np.inf)])[
            point_indices
        ]
        for start in range(0, len(queries), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            local_squared = np.sort(
                _squared(
                    leaf_points[tree.leaf_of(queries[batch])] - queries[batch, None]
                )
            )
            bounds[batch] = np.minimum(bounds[batch], local_squared[:, :count][:, -1])
        for rows, leaf_ids in tree.leaves_near(queries, bounds):
            differences = leaf_points[leaf_ids]
            differences -= queries[rows, None]
            pairs, positions = np.nonzero(
                _may_be_within(differences, bounds[rows, None])
            )
            squared = _squared(differences[pairs, positions])
            top_k.offer(
                rows[pairs], squared, labels[point_indices[leaf_ids[pairs], positions]]
            )
    return pa.table({"point": asked["point"], "nearest": top_k.as_lists()})


class _TopKNeighbours:
    """Tracks each query's `count` nearest rows and the squared distance `limits` for new candidates."""

    def __init__(self, bounds: np.ndarray, count: int):
        self.limits = bounds.copy()
        self._squared = np.full((len(bounds), count), np.inf)
        self._labels = np.zeros((len(bounds), count), np.int64)

    def offer(
        self, queries: np.ndarray, squared: np.ndarray, labels: np.ndarray
    ) -> None:
        query_ids = np.unique(queries)
        count = self._squared.shape[1]
        queries = np.append(np.repeat(query_ids, count), queries)
        squared = np.append(self._squared[query_ids], squared)
        labels = np.append(self._labels[query_ids], labels)
        order = np.lexsort((labels, squared, queries))
        top_indices = order[
            np.searchsorted(queries[order], query_ids)[:, None] + np.arange(count)
        ]
        self._squared[query_ids], self._labels[query_ids] = (
            squared[top_indices],
            labels[top_indices],
        )
        self.limits[query_ids] = np.minimum(
            self.limits[query_ids], self._squared[query_ids, -1]
        )

    def as_lists(self) -> pa.ListArray:
        is_valid = np.isfinite(self._squared) & (self._squared <= self.limits[:, None])
        fields = [self._squared[is_valid], self._labels[is_valid]]
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        neighbours = pa.StructArray.from_arrays(fields, ["squared", "label"])
        return pa.ListArray.from_arrays(offsets, neighbours)


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _squared(differences: np.ndarray) -> np.ndarray:
    """Return squared norms, summing terms in ascending order so axis order can't break a tie."""
    return np.sort(differences**2).sum(axis=-1)


def _may_be_within(differences: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cheaply test squared norms against `bounds`, with no false negatives relative to `_squared`."""
    return (
        np.einsum("...i,...i", differences, differences)
        <= bounds * _ROUNDING_TOLERANCE_FACTOR
    )
