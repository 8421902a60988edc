"""Spatial grids and distances. `endpoint` is either 'pickup' or 'dropoff'.

Valid trips fall within a 0.6 by 0.4 degree bounding box, so there are at most 61 x 41 cells and
601 x 401 blocks regardless of the number of trips.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import exact

CELLS_PER_DEGREE = 100
BLOCKS_PER_DEGREE = 1000
UNITS_PER_DEGREE = 10_000_000

EARTH_RADIUS_MILES = 3958.8
MILES_PER_DEGREE_LONGITUDE = 52.4
MILES_PER_DEGREE_LATITUDE = 69.1

CELL_COLUMNS = ("cell_x", "cell_y")
BLOCK_COLUMNS = ("block_x", "block_y")
ROUTE_COLUMNS = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")

_ID_STRIDE = 1_000_000
_ID_OFFSET = _ID_STRIDE // 2


def to_fixed_point_sql(degrees: str) -> str:
    """Return SQL that converts a coordinate to a fixed-point integer in units of 1e-7 degrees."""
    return exact.to_unscaled_sql(degrees, scale=7)


def square_columns(endpoint: str, squares_per_degree: int, prefix: str) -> list[Column]:
    """Return the grid square containing the endpoint as columns `<prefix>_x` and `<prefix>_y`."""
    square_size = UNITS_PER_DEGREE // squares_per_degree
    return [
        F.expr(
            f"int(floor({to_fixed_point_sql(f'{endpoint}_{coordinate}')} / {square_size})) as {prefix}_{axis}"
        )
        for axis, coordinate in (("x", "longitude"), ("y", "latitude"))
    ]


def cell(endpoint: str) -> list[Column]:
    """Return the `CELL_COLUMNS` of the 0.01-degree cell containing the endpoint."""
    return square_columns(endpoint, CELLS_PER_DEGREE, "cell")


def route(squares_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return the `ROUTE_COLUMNS`: the trip's pickup and dropoff grid squares."""
    return [
        *square_columns("pickup", squares_per_degree, "pickup"),
        *square_columns("dropoff", squares_per_degree, "dropoff"),
    ]


def encode_square_id(x: str, y: str) -> Column:
    """Encode a cell or block as a single integer ID. IDs sort by x, then y."""
    return F.expr(f"({x} + {_ID_OFFSET}L) * {_ID_STRIDE} + {y} + {_ID_OFFSET}")


def decode_square_id(square_id: str, prefix: str) -> list[Column]:
    """Decode an ID from `encode_square_id` into columns `<prefix>_x` and `<prefix>_y`."""
    return [
        F.expr(
            f"cast({square_id} div {_ID_STRIDE} - {_ID_OFFSET} as int) as {prefix}_x"
        ),
        F.expr(f"cast({square_id} % {_ID_STRIDE} - {_ID_OFFSET} as int) as {prefix}_y"),
    ]


def neighbour_offsets() -> Column:
    """Generate nine rows of `dx` and `dy` offsets, covering a square and its eight neighbours."""
    offsets = (
        f"struct({dx} as dx, {dy} as dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    return F.expr(f"inline(array({', '.join(offsets)}))")


def straight_miles(start: str = "pickup", end: str = "dropoff") -> Column:
    """Return the great-circle distance between two points in miles, using the haversine formula."""
    lon_a, lat_a, lon_b, lat_b = (
        f"radians({point}_{axis})"
        for point in (start, end)
        for axis in ("longitude", "latitude")
    )
    haversine = (
        f"pow(sin(({lat_b} - {lat_a}) / 2), 2)"
        f" + cos({lat_a}) * cos({lat_b}) * pow(sin(({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_MILES}D * asin(sqrt({haversine}))")
