"""SQL expressions for strict casting of string fields.

Spark's built-in casts accept values that are invalid in a trip file, such as non-ASCII digits and
many timestamp formats. Each cast is therefore guarded by a regex and returns null on a mismatch.
"""

from collections.abc import Iterable

from farelake.schema import TIMESTAMP_TYPE

INTEGER_PATTERN = " *+[+-]?+[0-9]++ *+"
DECIMAL_PATTERN = (
    " *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
)
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Spaces, punctuation and digits. Spark's numeric casts are already strict for these strings.
_PLAIN_PATTERN = "[ -9]*+"

# Numbers that round to 0 but fail a decimal cast, such as 0e99 and 1e-999999999.
_UNDERFLOW_PATTERN = "(?:[ +0.-]++[eE].*|.*[eE]-0*+[0-9]{5}.*)"


def matches(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether the entire string matches the regex."""
    return rf"{expr} rlike r'\A{pattern}\z'"


def is_blank(expr: str) -> str:
    """Return a SQL predicate that checks whether the string is null, empty or only spaces."""
    return f"coalesce(trim({expr}) = '', true)"


def are_plain(exprs: Iterable[str]) -> str:
    """Return a SQL predicate that checks whether all strings are safe for unguarded numeric casts.

    This is true for nearly every row.
    """
    return matches(f"concat_ws('', {', '.join(exprs)})", _PLAIN_PATTERN)


def strict_cast(expr: str, target_type: str, is_plain: str = "false") -> str:
    """Return SQL that casts a string to `target_type`, or to null if it is invalid.

    String targets are only trimmed. `is_plain` is the result of `are_plain` and enables a fast
    path that skips the regex check for each numeric field.
    """
    if target_type == "string":
        return f"trim({expr})"
    if target_type == TIMESTAMP_TYPE:
        guarded_expr = f"if({matches(expr, TIME_PATTERN)}, {expr}, null)"
    elif target_type.startswith("decimal"):
        guarded_expr = f"""
            case when {is_plain} then {expr}
                 when not {matches(expr, DECIMAL_PATTERN)} then null
                 when {matches(expr, _UNDERFLOW_PATTERN)} then '0'
                 else {expr} end"""
    else:
        guarded_expr = (
            f"if({is_plain} or {matches(expr, INTEGER_PATTERN)}, {expr}, null)"
        )
    return f"try_cast({guarded_expr} as {target_type})"
