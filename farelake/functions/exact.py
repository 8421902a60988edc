"""Exact sums, means and ratios of amounts. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"


def to_unscaled_sql(value: str, scale: int = 2) -> str:
    """Return SQL that converts a decimal of up to 15 digits to an unscaled integer, such as cents.

    This is exact, and twice as fast as decimal arithmetic, which allocates big numbers per row.
    """
    return f"bigint(rint(double({value}) * {10**scale}))"


def from_hundredths(hundredths: str) -> Column:
    """Convert integer hundredths to an amount with two decimal places, treating null as 0."""
    return F.expr(f"cast(coalesce({hundredths}, 0) * 0.01 as {SUM_TYPE})")


def total(amount: str, condition: str = "true") -> Column:
    """Sum the non-null amounts in rows matching `condition`, returning 0 if there are none."""
    return from_hundredths(f"sum(if({condition}, {to_unscaled_sql(amount)}, null))")


def grand_total(subtotal: str, condition: str = "true") -> Column:
    """Sum pre-aggregated amounts that may exceed 15 digits. Otherwise the same as `total`."""
    return F.expr(
        f"cast(coalesce(sum(if({condition}, {subtotal}, null)), 0) as {SUM_TYPE})"
    )


def ratio(dividend: str, divisor: str, precision: int = 12, scale: int = 2) -> Column:
    """Divide and round once, half away from zero. Return null if the divisor is 0 or null.

    Decimal division can reduce the result to as few as six decimal places, and rounding again can
    be off by one in the last digit. Integer division avoids this double rounding.
    """
    numerator = f"cast({dividend} as decimal(38,6))"
    denominator = f"cast({divisor} as decimal(38,6))"
    unscaled = f"(abs({numerator}) * {2 * 10**scale} + abs({denominator})) div nullif(2 * abs({denominator}), 0)"
    sign = f"if(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return F.expr(
        f"cast(({unscaled}) * {sign} * 1e-{scale}BD as decimal({precision},{scale}))"
    )
