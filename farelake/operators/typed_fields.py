"""Cast the string fields of trip records and track cast failures.

A cast failure is a non-blank value that can't be converted to its target type. Failures and blanks
both become null, so only the flags added here can distinguish them.
"""

from pyspark.sql import DataFrame

from farelake.functions.casts import are_plain, is_blank, strict_cast
from farelake.schema import TIMESTAMP_TYPE, FIELDS

CAST_FIELDS = tuple(field for field in FIELDS if field.type != "string")
CAST_COLUMNS = tuple(field.name for field in CAST_FIELDS)

# SQL over the output of `cast_fields`: each row's cast failure count and the affected columns.
CAST_FAILURE_COUNT_SQL = " + ".join(
    f"cast(lost_{name} as int)" for name in CAST_COLUMNS
)
CAST_FAILURE_COLUMNS_SQL = "concat_ws(',', {})".format(
    ", ".join(f"if(lost_{name}, '{name}', null)" for name in CAST_COLUMNS)
)


def cast_fields(
    raw_df: DataFrame, *passthrough_cols: str, prefix: str = ""
) -> DataFrame:
    """Return `passthrough_cols`, the 19 staging columns and a `lost_<column>` flag for each cast.

    Set a `prefix` for the staging columns to pass the raw fields through without name collisions.
    """
    numeric_cols = (
        field.header for field in CAST_FIELDS if field.type != TIMESTAMP_TYPE
    )
    cast_exprs = {
        field: strict_cast(field.header, field.type, "is_plain") for field in FIELDS
    }
    # Repeating a cast within one projection makes Spark compile it once, as its own method.
    # A single generated method containing every cast would be too large for the JVM to optimize.
    return raw_df.selectExpr("*", f"{are_plain(numeric_cols)} as is_plain").selectExpr(
        *passthrough_cols,
        *(f"{expr} as {prefix}{field.name}" for field, expr in cast_exprs.items()),
        *(
            f"{cast_exprs[field]} is null and not {is_blank(field.header)} as lost_{field.name}"
            for field in CAST_FIELDS
        ),
    )
