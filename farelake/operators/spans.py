"""Time range filters that are simple enough for Parquet predicate pushdown."""

from collections.abc import Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PUSHED_SPANS = 16

# Start and end timestamps, both inclusive.
Span = tuple[datetime, datetime]


def within_spans(timestamp_col: str, spans: Iterable[Span]) -> Column:
    """Build a predicate matching timestamps in any of the spans, which must not overlap.

    If there are more than `MAX_PUSHED_SPANS`, the closest spans are merged, so the predicate may
    also match timestamps in the gaps between them.
    """
    spans = sorted(spans)
    if not spans:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_indices = [0, *sorted(indices_by_gap[: MAX_PUSHED_SPANS - 1]), len(spans)]
    predicates = (
        f"{timestamp_col} between timestamp_ntz'{spans[start][0]}' and timestamp_ntz'{spans[end - 1][1]}'"
        for start, end in pairwise(split_indices)
    )
    return F.expr(" or ".join(predicates))
