"""Builders for synthetic trips, trip CSV files and data folders."""

import math
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.schema import (
    DROPOFF,
    FIELDS,
    PICKUP,
    RAW_COLUMNS,
    STAGING_SCHEMA,
    TRIP_COLUMNS,
)
from farelake.sources.code_lists import STANDARD_CODES
from farelake.sources.store import Store
from farelake.sources.tables import CODE_TABLES, TABLE_SCHEMAS

HEADER = ",".join(RAW_COLUMNS)

_DECIMAL_COLUMNS = {field.name for field in FIELDS if field.type.startswith("decimal")}


def trip(
    at="2016-01-15 12:00:00",
    seconds=600,
    start=(-74.0, 40.7),
    end=(-73.98, 40.72),
    **overrides,
):
    """Build a trip with valid defaults, applying `overrides` by column name."""
    pickup = datetime.fromisoformat(str(at))
    row = {
        "vendor_id": 1,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2,
        "pickup_longitude": start[0],
        "pickup_latitude": start[1],
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "dropoff_longitude": end[0],
        "dropoff_latitude": end[1],
        "payment_type": 1,
        "fare_amount": 9,
        "extra": 0,
        "mta_tax": 0.5,
        "tip_amount": 2.2,
        "tolls_amount": 0,
        "improvement_surcharge": 0.3,
        "total_amount": 12,
    } | overrides
    return {
        name: (
            Decimal(str(value))
            if name in _DECIMAL_COLUMNS and value is not None
            else value
        )
        for name, value in row.items()
    }


def generate_city_trips(count: int, seed: int = 1) -> list[dict]:
    """Generate realistic January-February 2016 trips across five zones, mostly intra-zone."""
    rng = random.Random(seed)
    zones = [(-74.2, 40.6), (-74.1, 40.8), (-74.0, 40.7), (-73.9, 40.6), (-73.8, 40.8)]

    def sample_point(centre: tuple[float, float]) -> tuple[float, ...]:
        return tuple(round(rng.gauss(degrees, 0.006), 7) for degrees in centre)

    def generate_trip() -> dict:
        pickup_zone = rng.randrange(len(zones))
        start = sample_point(zones[pickup_zone])
        end = sample_point(
            zones[pickup_zone] if rng.random() < 0.8 else rng.choice(zones)
        )
        miles = round(0.2 + 75 * math.dist(start, end), 2)
        second_of_day = round(rng.gauss(6 + 3 * pickup_zone, 2) * 3600) % 86400
        fare = round(3 + 2.5 * miles, 2)
        return trip(
            datetime(2016, 1, 1)
            + timedelta(days=rng.randrange(60), seconds=second_of_day),
            round((60 + 200 * miles) * rng.uniform(0.9, 1.1)),
            start,
            end,
            vendor_id=rng.choice((1, 2)),
            trip_distance=miles,
            fare_amount=fare,
            total_amount=round(fare + 3, 2),
        )

    return [generate_trip() for _ in range(count)]


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = STAGING_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_data_folder(
    folder: Path, base: Path | None = None, **rows: list[dict]
) -> None:
    """Write all input tables, appending `rows` to `base` data; use standard codes if no `base`."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows.get(name, ()), schema)
        if base:
            base_table = pq.read_table(base / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    for dimension, name in () if base else CODE_TABLES.items():
        labels = STANDARD_CODES[dimension]
        columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
        codes = pa.table([range(1, len(labels) + 1), labels], columns)
        pq.write_table(codes, folder / f"{name}.parquet")


def make_raw_trip(row: dict | None = None, **texts: str | None) -> dict:
    """Return a trip as strings keyed by CSV header name, with overrides from `texts`."""
    values = row or trip()
    raw_values = (
        "" if values[name] is None else str(values[name]) for name in TRIP_COLUMNS
    )
    return dict(zip(RAW_COLUMNS, raw_values, strict=True)) | texts


def line(row: dict | None = None, **texts: str) -> str:
    """Format a trip as a CSV line."""
    return ",".join(make_raw_trip(row, **texts).values())


def write_csv(path: Path, *lines: str, header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join((header, *lines)) + "\n", encoding="utf-8")
    return str(path)


class SimulatedCrash(BaseException):
    """Simulates a process crash: no job catches it and no cleanup runs."""


@contextmanager
def killed_at_commit(store: Store, number: int = 1) -> Iterator[None]:
    """Inject and expect a crash at commit `number`, leaving its files written but uncommitted."""
    original_commit, attempts = store.commit, []

    def commit_or_crash(change):
        attempts.append(change)
        if len(attempts) == number:
            raise SimulatedCrash
        original_commit(change)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "commit", commit_or_crash)
        yield
