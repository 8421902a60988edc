"""Synthetic edge-case rows for the input tables."""

from farelake.schema import DROPOFF, PICKUP, RAW_COLUMNS, TRIP_COLUMNS
from tests.builders import HEADER, line, make_raw_trip, trip

LARGEST_AMOUNT = "99999999.99"

_DUPLICATED_TRIP = trip("2016-02-24 08:00:00")
_CORRECTED_TRIP = trip("2016-02-25 09:00:00")

EDGE_CASE_TRIPS = [
    dict.fromkeys(TRIP_COLUMNS),
    *(trip(**{column: None}) for column in TRIP_COLUMNS),
    *(trip(**{column: None}) for column in ("vendor_id", "tip_amount", "total_amount")),
    *[_DUPLICATED_TRIP] * 800,
    _DUPLICATED_TRIP
    | {
        "fare_amount": -_DUPLICATED_TRIP["fare_amount"],
        "total_amount": -_DUPLICATED_TRIP["total_amount"],
    },
    _CORRECTED_TRIP,
    trip("2016-02-24 08:01:00"),
    trip("2016-02-24 08:02:01"),
    trip(start=(-74.3, 40.5), end=(-73.7, 40.9)),
    trip(start=(-74.3000001, 40.5)),
    trip(start=(-74.01, 40.71), end=(-74.01, 40.71), trip_distance=0.01, seconds=1),
    trip(trip_distance=99.99, seconds=10799),
    trip(trip_distance=100),
    trip(seconds=10800),
    trip(seconds=0),
    trip(seconds=-1),
    trip(passenger_count=2**31 - 1),
    trip(passenger_count=2**31 - 1),
    trip(vendor_id=-(2**40), rate_code_id=6),
    trip(payment_type=2**40, rate_code_id=-1),
    trip(
        rate_code_id=5,
        fare_amount=0.01,
        tip_amount=LARGEST_AMOUNT,
        total_amount=LARGEST_AMOUNT,
    ),
    trip(tip_amount=-1, total_amount=f"-{LARGEST_AMOUNT}", store_and_fwd_flag=" y"),
    trip("2016-01-31 23:58:00", passenger_count=3),
    trip("2016-02-01 00:03:00"),
    trip("2016-01-20 23:50:00"),
    trip("2016-01-20 23:59:30"),
    trip("2016-01-21 00:00:01", start=(-73.98, 40.72)),
    trip("2015-12-31 23:59:59"),
    trip("2015-12-31 23:59:59", payment_type=21, rate_code_id=21, vendor_id=21),
    trip("1969-12-31 23:55:00", payment_type=22),
    trip("2014-11-02 01:30:00", seconds=3600),
    trip("2016-02-29 02:30:00", seconds=13 * 86400),
]

EDGE_CASE_LOADS = [
    {"load_no": 1} | dict.fromkeys(TRIP_COLUMNS),
    *[{"load_no": 2} | _DUPLICATED_TRIP] * 300,
    {"load_no": 2} | trip(tip_amount=None),
    {"load_no": 2} | trip("2016-02-25 09:00:00", total_amount=15),
    {"load_no": 2} | trip("2016-02-25 09:00:00", total_amount=None),
    {"load_no": 3} | trip("2016-02-25 09:00:00", fare_amount=0, total_amount=0),
    {"load_no": 3} | trip("2016-03-13 02:30:00"),
    {"load_no": 4} | _CORRECTED_TRIP,
    {"load_no": 4} | trip(vendor_id=None, store_and_fwd_flag="Y"),
    {"load_no": 40} | trip(**{PICKUP: None, DROPOFF: None}),
]

# Deliberately malformed or unusual raw field values.
_EDGE_CASE_FIELDS = [
    {"fare_amount": " 1.005 ", "extra": ".5", "mta_tax": "3.", "vendorid": "+01"},
    {"fare_amount": "-1.005", "tip_amount": "1.23E1", "store_and_fwd_flag": " y "},
    {"tolls_amount": "  ", PICKUP: "2016-03-13 02:30:00", "store_and_fwd_flag": " "},
    {
        "passenger_count": "7.9",
        "vendorid": "1.0",
        "fare_amount": "NaN",
        "extra": "１２",
    },
    {"passenger_count": "2147483648", "fare_amount": "99999999.995", "extra": "\t1"},
    {
        PICKUP: "2016-02-30 10:00:00",
        DROPOFF: "2016-01-15T12:00:00",
        "tip_amount": "1 2",
    },
    {"payment_type": "-", "extra": ".", "mta_tax": "$1", "tip_amount": "1-"},
]

EDGE_CASE_RAW_TRIPS = [
    {"source_file": "nothing.csv"} | dict.fromkeys(RAW_COLUMNS),
    *(
        {"source_file": "odd.csv"} | make_raw_trip(**overrides)
        for overrides in _EDGE_CASE_FIELDS
    ),
]

_EDGE_CASE_FILES = {
    ("2015 100%/ü", ""): [HEADER.upper()],
    ("2015 100%/ü", "_a=b [1]*.csv"): [
        HEADER.replace("extra", '"extra"'),
        *(line(**overrides) for overrides in _EDGE_CASE_FIELDS[:3]),
        "",
        "   ",
        line(store_and_fwd_flag='"a,""b"', extra='""'),
        line(total_amount='"12'),
    ],
    ("2015 faulty", "a.csv"): ["", line()],
    ("2015 faulty", "b.csv"): [
        HEADER,
        HEADER,
        *(line(**overrides) for overrides in _EDGE_CASE_FIELDS),
    ],
    ("2015 faulty", "c.csv"): [
        HEADER,
        "\t",
        "#",
        line() + ",",
        line(extra='"1'),
        "," * 18,
    ],
    ("2015 faulty", "d.csv"): [f"\ufeff{HEADER}", line(total_amount='""""'), line()],
    ("2015 faulty", "e.csv"): [HEADER, "1," * 21_000, line()],
    ("2015 layouts", "a.csv"): [
        ' Tip_Amount ,note,"total_amount"',
        "1,x,2",
        "1,x",
        "one,x,2",
    ],
    ("2015 layouts", "b.csv"): ["extra,EXTRA", "1,2"],
}

EDGE_CASE_FILE_LINES = [
    {
        "delivery": delivery,
        "file_name": name,
        "line_no": 7 + 100_000 * index,
        "line_text": text,
    }
    for (delivery, name), lines in _EDGE_CASE_FILES.items()
    for index, text in enumerate(lines)
]

EDGE_CASE_CODES = {
    "vendor_codes": [{"vendor_id": 21, "vendor_name": "(unlisted)"}],
    "rate_codes": [{"rate_code_id": 21, "rate_name": ' (all), "x"\n'}],
    "payment_codes": [
        {"payment_type_id": code, "payment_name": ""} for code in (21, 22)
    ],
}

EDGE_CASE_PAGE_REQUESTS = [
    {"request_id": 101, "page_limit": 500, "page_offset": 2**31 - 1},
    {
        "request_id": 102,
        "page_limit": 500,
        "page_offset": 400,
        "pickup_date_from": 20160224,
    },
    {
        "request_id": 103,
        "page_limit": 500,
        "pickup_date_from": 20160115,
        "pickup_date_to": 2**30,
    },
]
