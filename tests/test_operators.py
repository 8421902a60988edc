"""Test the generic operators on skewed data and edge cases."""

import math
import random
import tracemalloc
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from farelake.geo.zones import with_zones
from farelake.operators import joins, neighbours, ordering, sizing
from farelake.session import session_settings
from farelake.sources.records import create_dataframe
from farelake.sources.tables import TABLE_SCHEMAS
from tests.builders import make_df, trip
from tests.comparison import column


def test_percentiles_across_buckets_match_sorted_list(spark):
    counts = {-1500: 2, -1: 1, 0: 40, 999: 3, 1000: 1, 70_000: 5}
    values = sorted(value for value, count in counts.items() for _ in range(count))
    percentiles = {f"p{percent}": percent for percent in (1, 4, 50, 83, 90, 100)}
    df = create_dataframe(
        spark, [(1, *item) for item in counts.items()], "key int, value int, count int"
    )
    result = ordering.exact_percentiles(
        df, ["key"], "value", percentiles, width=1000
    ).first()
    assert list(result[2:]) == [
        values[math.ceil(52 * p / 100) - 1] for p in percentiles.values()
    ]


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 6000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 7) as value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitioned_df = ordering.with_range_partitions(df, ["value"])
        numbered_rows = sorted(
            ordering.with_row_numbers(df, ["value"], "number").collect()
        )
    assert max(column(partitioned_df.groupBy("range_no").count(), "count")) < 1500
    assert numbered_rows == list(enumerate(column(df, "value"), 1))


@pytest.mark.parametrize(
    ("words", "most_kept"), [(2**20, 1010), (100, 2000), (1, 10_000)]
)
def test_bloom_prefilter_keeps_each_match_once_at_any_saturation(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    keys_df = spark.range(3000).selectExpr("id % 1000 as id")
    filtered_ids = column(
        joins.prefilter_by_keys(spark.range(10_000), keys_df, ["id"]), "id"
    )
    assert filtered_ids[:1000] == list(range(1000))
    assert len(set(filtered_ids)) == len(filtered_ids) <= most_kept


def test_bloom_prefilter_is_skipped_for_too_many_keys(spark):
    df = spark.range(10)
    assert joins.prefilter_by_keys(df, spark.range(10**12), ["id"]) is df


def test_only_small_dataframes_get_broadcast_hint(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert sizing.broadcast_if_small(small_df) is not small_df
    assert sizing.broadcast_if_small(large_df) is large_df


def point_from_offset(x: float, y: float) -> tuple[Decimal, Decimal]:
    """Return (lon, lat) for an offset in hundredths of a degree from the service area centre."""
    return (
        Decimal("-74") + Decimal(str(x)) / 100,
        Decimal("40.7") + Decimal(str(y)) / 100,
    )


def test_zone_lookup_handles_boundaries_concave_polygons_and_overlaps(spark):
    concave = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    clockwise_overlapping = [(3, 0), (3, 2), (6, 2), (6, 0)]
    self_intersecting = [(10, 0), (12, 2), (12, 0), (10, 2)]
    expected = {
        (1, 2): 1,
        (2, 2): 1,
        (2, 2.00001): None,
        (3, 3): 1,
        (2, 4): None,
        (1, 0): 1,
        (-0.00001, 0): None,
        (3.5, 1): 1,
        (4.00001, 1): 2,
        (6, 2): 2,
        (10.5, 1): 3,
        (11, 1): 3,
        (11, 1.5): None,
    }
    zones = [
        {
            "zone_id": zone_id,
            "borough": "Middle",
            "ring": [point_from_offset(*vertex) for vertex in (*ring, ring[0])],
        }
        for zone_id, ring in enumerate(
            (concave, clockwise_overlapping, self_intersecting), 1
        )
    ]
    trips = [
        trip(start=point_from_offset(*point), vendor_id=n)
        for n, point in enumerate(expected)
    ]
    zoned_df = with_zones(
        make_df(spark, trips), make_df(spark, zones, TABLE_SCHEMAS["zone_shapes"])
    )
    result = sorted(zoned_df.select("vendor_id", "pickup_zone_id").collect())
    assert result == list(enumerate(expected.values()))


@pytest.mark.parametrize(("stored_points", "region_points"), [(3, 1), (1500, 100)])
def test_nearest_neighbours_across_regions_match_brute_force(
    spark, monkeypatch, stored_points, region_points
):
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 7)
    rng = random.Random(2)

    def sample_point() -> tuple[float, ...]:
        spread = rng.choice((0, 2, 1000))
        return tuple(float(rng.randint(-spread, spread)) for _ in range(3))

    def find_nearest(query: tuple) -> list:
        sq_dists = (
            (sum((a - b) ** 2 for a, b in zip(query, p, strict=True)), n)
            for p, n in points
        )
        return sorted(sq_dists)[:5]

    points = [(sample_point(), rng.randrange(50)) for _ in range(stored_points)]
    queries = [sample_point() for _ in range(200)]
    result = neighbours.nearest_neighbours(
        create_dataframe(spark, zip(queries), "point array<double>"),
        create_dataframe(spark, points, "point array<double>, label bigint"),
        5,
        region_points,
    )
    expected = {query: find_nearest(query) for query in queries}
    assert {tuple(row.point): row.nearest for row in result.collect()} == expected


def test_neighbour_search_far_from_dense_cluster_uses_bounded_memory():
    rng = np.random.default_rng(4)
    points = rng.normal(0, 50, (20_000, 4)).round()
    labels = rng.integers(0, 9, 20_000)
    queries = rng.normal(0, 100_000, (300, 4)).round()
    query_table = pa.table(
        {"point": queries.tolist(), "bound": np.full(len(queries), np.inf)}
    )
    point_table = pa.table({"point": points.tolist(), "label": labels})
    tracemalloc.start()
    try:
        result = neighbours._search_region(query_table, point_table, 10)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40_000_000
    for query, nearest in zip(queries, result["nearest"].to_pylist(), strict=True):
        sq_dists = ((points - query) ** 2).sum(axis=1)
        nearest_indices = np.lexsort((labels, sq_dists))[:10]
        assert nearest == [
            {"squared": sq_dists[n], "label": labels[n]} for n in nearest_indices
        ]
