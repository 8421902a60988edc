"""SQL expressions for parsing the lines of a trip CSV file.

A field enclosed in double quotes may contain commas. Embedded quotes are escaped by doubling, and
an unterminated quoted field runs to the end of the line.
"""

from farelake.functions.casts import matches
from farelake.schema import RAW_COLUMNS

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The expected column names, each optionally quoted. They are matched case-insensitively.
_HEADER_NAMES = ",".join(rf'(?:{name}|"{name}(?:"|\z))' for name in RAW_COLUMNS)
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?'


def is_header(line: str) -> str:
    """Whether the line names the trip fields in order. A byte-order mark may come first."""
    return matches(line, f"(?i){BYTE_ORDER_MARK}*{_HEADER_NAMES}")


def field_count(line: str) -> str:
    """Return SQL that counts the fields in the line without splitting it."""
    stripped_line = f"regexp_replace({line}, '(^|,){_QUOTED_FIELD_PATTERN}', '$1')"
    count_with_quotes = f"regexp_count({stripped_line}, ',') + 1"
    # Fast path, as most lines have no quotes: append a quote as a sentinel field and find its index.
    count_without_quotes = f"""find_in_set('"', concat({line}, ',"')) - 1"""
    return f"""if(contains({line}, '"'), {count_with_quotes}, {count_without_quotes})"""


def fields(line: str) -> str:
    """Return SQL that splits the line into a variable-length array of unquoted fields."""
    raw_fields = f"regexp_extract_all(concat(',', {line}), ',((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)', 1)"
    unquoted_field = f"""replace(regexp_replace(field, '^{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"')"""
    parsed_fields = f"""transform({raw_fields}, field -> if(field like '"%', {unquoted_field}, field))"""
    return f"""if(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""
