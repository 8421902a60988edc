"""Exact point-in-polygon lookup as an equi-join on a grid index.

Coordinates are converted to fixed point (1e-7 degrees), so points on an edge are detected exactly.
The index lists the candidate zones for each grid cell. A cell fully inside a zone needs no geometry
test; for boundary cells, the index keeps only the edges that an eastward ray can intersect.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.grid import UNITS_PER_DEGREE, to_fixed_point_sql
from farelake.operators.sizing import broadcast_if_small
from farelake.sources.scratch import materialize

SQUARE_UNITS = 10_000


def _square(coord: str) -> str:
    return f"floor({coord} / {SQUARE_UNITS})"


def _square_id(x: str, y: str) -> str:
    """Return SQL for a single cell id, which is a faster join key than two coordinates."""
    return f"{x} * {360 * UNITS_PER_DEGREE // SQUARE_UNITS} + {y}"


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Return SQL for a boundary-inclusive even-odd ray casting test. Edges must have y0 <= y1.

    Every edge east of the point toggles the result. An edge through the point makes the result
    permanently null, which is then treated as inside.
    """
    cross_lhs = f"({x} - e.x0) * (e.y1 - e.y0)"
    cross_rhs = f"(e.x1 - e.x0) * ({y} - e.y0)"
    merge_expr = f"""
        case when {y} < e.y0 or {y} > e.y1 or {x} > e.east then inside
             when {x} < e.west or {cross_lhs} < {cross_rhs} then inside = ({y} = e.y1)
             when {cross_lhs} > {cross_rhs} then inside end"""
    return f"coalesce(aggregate({edges}, false, (inside, e) -> {merge_expr}), true)"


def _explode_edges(zones: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode each ring into one row per edge, with `zone` and `edge` struct columns."""
    vertex = f"struct({to_fixed_point_sql('v.latitude')} as y, {to_fixed_point_sql('v.longitude')} as x)"
    valid_vertices = (
        "filter(ring, v -> v.longitude is not null and v.latitude is not null)"
    )
    return (
        zones.selectExpr(
            f"struct({', '.join(attributes)}) as zone",
            f"transform({valid_vertices}, v -> {vertex}) as ring",
        )
        .filter("size(ring) > 1")
        .selectExpr(
            "zone",
            "inline(transform(slice(ring, 2, size(ring)),"
            " (v, i) -> struct(least(v, ring[i]) as low, greatest(v, ring[i]) as high)))",
        )
        .selectExpr(
            "zone",
            "struct(low.x as x0, low.y as y0, high.x as x1, high.y as y1,"
            " least(low.x, high.x) as west, greatest(low.x, high.x) as east) as edge",
        )
    )


def index_zones(
    zones: DataFrame,
    attributes: Sequence[str],
    bbox: Mapping[str, tuple[Decimal, Decimal]],
) -> DataFrame:
    """Build a grid index of closed `ring`s covering the longitude and latitude ranges in `bbox`.

    Where zones overlap, the one whose `attributes` sort first takes precedence.
    """

    def explode_cells_sql(low: str, high: str, axis: str) -> str:
        bbox_min, bbox_max = (
            f"{int(degrees * UNITS_PER_DEGREE)}L" for degrees in bbox[axis]
        )
        first = _square(f"greatest({low}, {bbox_min})")
        last = _square(f"least({high}, {bbox_max})")
        return (
            f"explode(case when {first} <= {last} then sequence({first}, {last}) end)"
        )

    strips = (
        _explode_edges(zones, attributes)
        .selectExpr(
            "*", f"{explode_cells_sql('edge.y0', 'edge.y1', 'latitude')} as square_y"
        )
        # Parallelize the few but expensive rows; both aggregations below then avoid a shuffle.
        .repartition(zones.sparkSession.sparkContext.defaultParallelism, "square_y")
        .groupBy("zone", "square_y")
        .agg(
            F.expr("collect_list(edge) as edges"),
            F.expr("min(edge.west) as west"),
            F.expr("max(edge.east) as east"),
        )
    )
    left = f"square_x * {SQUARE_UNITS}"
    bottom = f"square_y * {SQUARE_UNITS}"
    return materialize(
        strips.selectExpr(
            "*", f"{explode_cells_sql('west', 'east', 'longitude')} as square_x"
        )
        .withColumn("edges", F.expr(f"filter(edges, e -> e.east >= {left})"))
        .withColumn(
            "is_border", F.expr(f"exists(edges, e -> e.west < {left} + {SQUARE_UNITS})")
        )
        .filter(f"is_border or {_point_in_polygon_sql('edges', left, bottom)}")
        .groupBy("square_x", "square_y")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(zone, if(is_border, edges, null) as edges)))"
            ).alias("candidates")
        )
        .selectExpr(
            f"{_square_id('square_x', 'square_y')} as square",
            "if(candidates[0].edges is null, candidates[0].zone, null) as only_zone",
            "if(candidates[0].edges is null, null, candidates) as candidates",
        )
    )


def assign_zones(df: DataFrame, index: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Add a `<prefix>_zone` struct, or null, for each `<prefix>_longitude` and `<prefix>_latitude`.

    Each point matches at most one index row, so no rows are dropped or duplicated.
    """
    index, joined, zone_exprs = broadcast_if_small(index), df, []
    for prefix in prefixes:
        x, y = f"{prefix}_x", f"{prefix}_y"
        coords = {
            x: to_fixed_point_sql(f"{prefix}_longitude"),
            y: to_fixed_point_sql(f"{prefix}_latitude"),
        }
        prefixed_index = index.toDF(*(f"{prefix}_{column}" for column in index.columns))
        joined = (
            joined.withColumns({axis: F.expr(expr) for axis, expr in coords.items()})
            .withColumn(f"{prefix}_square", F.expr(_square_id(_square(x), _square(y))))
            .join(prefixed_index, f"{prefix}_square", "left")
        )
        contains_point = f"z.edges is null or {_point_in_polygon_sql('z.edges', x, y)}"
        first_match = f"get(filter({prefix}_candidates, z -> {contains_point}), 0).zone"
        zone_exprs.append(
            f"coalesce({prefix}_only_zone, {first_match}) as {prefix}_zone"
        )
    return joined.selectExpr(*df.columns, *zone_exprs)
