"""Schema definitions for the trip files, the staging table and the fact table."""

from typing import NamedTuple


class Field(NamedTuple):
    """One field of a trip record."""

    header: str
    name: str
    type: str


AMOUNT_TYPE = "decimal(10,2)"
COORDINATE_TYPE = "decimal(11,7)"
TIMESTAMP_TYPE = "timestamp_ntz"

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Trip file fields in file order: lowercase header name, staging column name, staging type.
FIELDS = (
    Field("vendorid", "vendor_id", "bigint"),
    Field(PICKUP, PICKUP, TIMESTAMP_TYPE),
    Field(DROPOFF, DROPOFF, TIMESTAMP_TYPE),
    Field("passenger_count", "passenger_count", "int"),
    Field("trip_distance", "trip_distance", AMOUNT_TYPE),
    Field("pickup_longitude", "pickup_longitude", COORDINATE_TYPE),
    Field("pickup_latitude", "pickup_latitude", COORDINATE_TYPE),
    Field("ratecodeid", "rate_code_id", "bigint"),
    Field("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    Field("dropoff_longitude", "dropoff_longitude", COORDINATE_TYPE),
    Field("dropoff_latitude", "dropoff_latitude", COORDINATE_TYPE),
    Field("payment_type", "payment_type", "bigint"),
    Field("fare_amount", "fare_amount", AMOUNT_TYPE),
    Field("extra", "extra", AMOUNT_TYPE),
    Field("mta_tax", "mta_tax", AMOUNT_TYPE),
    Field("tip_amount", "tip_amount", AMOUNT_TYPE),
    Field("tolls_amount", "tolls_amount", AMOUNT_TYPE),
    Field("improvement_surcharge", "improvement_surcharge", AMOUNT_TYPE),
    Field("total_amount", "total_amount", AMOUNT_TYPE),
)

RAW_COLUMNS = tuple(field.header for field in FIELDS)
RAW_SCHEMA = ", ".join(f"{column} string" for column in RAW_COLUMNS)

TRIP_COLUMNS = tuple(field.name for field in FIELDS)
STAGING_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
LOAD_SCHEMA = f"load_no int, {STAGING_SCHEMA}"

PICKUP_POINT = ("pickup_longitude", "pickup_latitude")
COORDINATES = (*PICKUP_POINT, "dropoff_longitude", "dropoff_latitude")
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# Trips have no source ID, so this natural key identifies records of the same trip.
TRIP_KEY = ("vendor_id", PICKUP, DROPOFF, *PICKUP_POINT)
# The same key for grouping and joins. Spark sorts fastest with a high-cardinality column first.
TRIP_KEY_BY_TIME = (PICKUP, DROPOFF, *PICKUP_POINT, "vendor_id")

CALENDAR_KEYS = (
    "pickup_date_id",
    "pickup_time_id",
    "dropoff_date_id",
    "dropoff_time_id",
)
CODE_KEYS = ("vendor_id", "payment_type_id", "rate_code_id")

FACT_COLUMNS = (
    *CALENDAR_KEYS,
    *CODE_KEYS,
    *COORDINATES,
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    *CHARGES,
    "total_amount",
)
