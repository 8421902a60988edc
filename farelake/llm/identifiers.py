"""Regex patterns and validators for fixed-format direct personal identifiers (PII).

Quantifiers are possessive and anchored to the start of a run. They match the same text as the plain
patterns, but avoid Java stack overflows and quadratic search time on long runs of digits or letters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Identifier(NamedTuple):
    """The regex, match validator and canonicalisation function for one identifier type."""

    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""
    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    checksum = F.aggregate(
        weighted_digits, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

IDENTIFIERS = {
    "email": Identifier(_EMAIL_PATTERN, F.isnotnull, F.lower),
    "ip": Identifier(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, F.lower),
    "card": Identifier(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": Identifier(
        r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}

# Matches every text that contains an identifier and filters out most other texts.
PREFILTER_PATTERN = r"[@0-9](?:(?<=@)|[\x20().-]*+[0-9])"
