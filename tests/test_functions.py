"""Edge-case tests for casts, timestamp arithmetic, exact decimal arithmetic and grid cells."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from farelake.functions import casts, clock, exact, grid
from farelake.schema import AMOUNT_TYPE, TIMESTAMP_TYPE, PICKUP
from farelake.session import session_settings
from farelake.sources.records import create_dataframe
from tests.builders import make_df, trip

# Synthetic malformed or unusual strings and their expected cast results, by target type.
CASTS = {
    "int": {
        **dict.fromkeys(["1", "+1", " 01 "], 1),
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [None, "", " ", "7.9", "1.0", "1e1", "2147483648", "１", "\t1", "1\n", "-"]
        ),
    },
    AMOUNT_TYPE: {
        ".5": Decimal("0.50"),
        " 3. ": Decimal(3),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": Decimal(1),
        "1.23e1": Decimal("12.30"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["0" * 50 + "7", "7" + "0" * 50 + "e-50", ".007E+003"], Decimal(7)
        ),
        **dict.fromkeys(["0e99", "1e-999999999", "-0.001"], Decimal(0)),
        **dict.fromkeys(
            ["99999999.995", "1e999999999", "NaN", "12,50", "１２", ".", "1d", "$1"]
        ),
    },
    TIMESTAMP_TYPE: {
        "2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2016-02-30 10:00:00", "2016-01-01 24:00:00", "2016-01-01 00:00:60"]
        ),
        **dict.fromkeys(
            ["2016-01-01", "2016-01-01T10:00:00", " 2016-01-01 10:00:00", "now"]
        ),
    },
    "string": {" y ": "y", " ": "", None: None},
}


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize("target", CASTS)
def test_strict_cast_with_and_without_fast_path(spark, target):
    raw_df = create_dataframe(spark, zip(CASTS[target]), "text string")
    for is_plain in ("false", casts.are_plain(["text"])):
        typed_df = raw_df.selectExpr(
            "text", casts.strict_cast("text", target, is_plain)
        )
        assert dict(typed_df.collect()) == CASTS[target]


def parse_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *", text):
        return None
    in_range = abs(Decimal(text)) < Decimal("99999999.995")
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


def parse_integer(text: str) -> int | None:
    return int(text) if re.fullmatch(" *[+-]?[0-9]+ *", text) else None


def test_strict_cast_matches_python_reference_for_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("05.+-e ", repeat=length)
    ]
    is_plain = casts.are_plain(["text"])
    cast_exprs = (
        casts.strict_cast("text", target, is_plain) for target in (AMOUNT_TYPE, "int")
    )
    typed_df = (
        create_dataframe(spark, zip(texts), "text string")
        .repartition(8)
        .selectExpr("text", *cast_exprs)
    )
    mismatches = [
        row
        for row in typed_df.collect()
        if row[1:] != (parse_amount(row[0]), parse_integer(row[0]))
    ]
    assert mismatches == []


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    trips_df = make_df(spark, [trip("2016-03-13 02:30:59", seconds=3601)])
    actual_df = trips_df.withColumn("second", clock.to_seconds(PICKUP)).select(
        clock.date_id(PICKUP),
        clock.time_id(PICKUP),
        clock.day_of_week(PICKUP),
        clock.hour_start(PICKUP),
        clock.from_seconds("second - 3600"),
        clock.trip_seconds(),
        clock.trip_minutes(),
    )
    hour_start = datetime(2016, 3, 13, 2)
    hour_earlier = datetime(2016, 3, 13, 1, 30, 59)
    assert actual_df.first() == (
        20160313,
        150,
        7,
        hour_start,
        hour_earlier,
        3601,
        Decimal("60.016667"),
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    expected = {
        (1005, 1000): Decimal("1.01"),
        (-1005, 1000): Decimal("-1.01"),
        (1005, -1000): Decimal("-1.01"),
        (1_004_999_999_999, 10**12): Decimal("1.00"),
        (1, 0): None,
        (None, 1): None,
    }
    actual_df = create_dataframe(spark, expected, "a bigint, b bigint").select(
        exact.ratio("a", "b")
    )
    assert [row[0] for row in actual_df.collect()] == list(expected.values())


def test_unscaled_values_are_exact_across_amount_range(spark):
    cents_df = spark.range(-(10**10) + 1, 10**10, 99_991)
    amounts_df = cents_df.selectExpr(
        "id", f"cast(id * 0.01 as {AMOUNT_TYPE}) as amount"
    )
    assert amounts_df.filter(f"{exact.to_unscaled_sql('amount')} <> id").isEmpty()


def test_grid_cell_lower_bounds_are_inclusive(spark):
    trips = [trip(start=(-74.01, 40.57)), trip(start=(-74.0100001, 40.5699999))]
    cells_df = make_df(spark, trips).select(*grid.cell("pickup"))
    assert cells_df.collect() == [(-7401, 4057), (-7402, 4056)]
