"""K-means with verified convergence and no empty clusters.

MLlib fits the centres, but neither reports convergence nor reseeds empty clusters, so
`refine_centres` follows it with Lloyd iterations until both guarantees hold. Input DataFrames have
an array column `point`.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centre = tuple[float, ...]

MAX_ITERATIONS = 200


class Cluster(NamedTuple):
    """A centre, the number of points assigned to it and the sum of their squared distances."""

    centre: Centre
    size: int
    squared_distance: float


def fit_centres(
    points: DataFrame, k: int, tolerance: float, seed: int = 1
) -> list[Centre]:
    """Fit up to `k` centres weighted by `weight`, or return the distinct points if at most `k`."""
    distinct_points = points.select("point").distinct().take(k + 1)
    if len(distinct_points) <= k:
        return [tuple(row.point) for row in distinct_points]
    kmeans = KMeans(
        weightCol="weight", k=k, tol=tolerance, maxIter=MAX_ITERATIONS, seed=seed
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def with_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the `nearest` centre's index and `squared_distance`. Ties go to the lowest index."""

    def distance_sql(centre: Centre) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centre)
        )

    distances_expr = f"cast(array({', '.join(map(distance_sql, centres))}) as array<double>) as distances"
    return points.selectExpr("*", distances_expr).selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances))) - 1 as nearest",
        "array_min(distances) as squared_distance",
    )


def refine_centres(
    points: DataFrame, centres: Sequence[Centre], k: int, tolerance: float
) -> list[Cluster]:
    """Run Lloyd iterations until each centre is within `tolerance` of its cluster's mean.

    Returns `k` clusters sorted by centre, or fewer if there are fewer distinct points. Each
    iteration is one scan that collects `k` rows.
    """
    while centres:
        centres = sorted(centres)
        assignments = with_nearest_centre(points, centres)
        cluster_stats = sorted(
            assignments.groupBy("nearest")
            .agg(
                F.count("*").alias("size"),
                F.sum("squared_distance").alias("spread"),
                F.array(
                    *(F.expr(f"avg(point[{axis}])") for axis in range(len(centres[0])))
                ),
            )
            .collect()
        )
        means = [tuple(row[-1]) for row in cluster_stats]
        new_centres = _find_split_point(assignments) if len(cluster_stats) < k else []
        shifts = (math.dist(centres[row.nearest], row[-1]) for row in cluster_stats)
        if not new_centres and max(shifts) <= tolerance:
            return [
                Cluster(centres[row.nearest], row.size, row.spread)
                for row in cluster_stats
            ]
        centres = means + new_centres
    return []


def _find_split_point(assignments: DataFrame) -> list[Centre]:
    """Return the farthest point among clusters with multiple distinct points, if there are any."""
    splittable_clusters = (
        assignments.groupBy("nearest")
        .agg(
            F.expr("min(point) <> max(point) as is_mixed"),
            F.expr("max(struct(squared_distance, point)) as farthest"),
        )
        .filter("is_mixed")
    )
    return [
        tuple(row.farthest.point)
        for row in splittable_clusters.orderBy(F.desc("farthest")).take(1)
    ]
