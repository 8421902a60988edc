"""Partition-pruned reads of the stream history relevant to a micro-batch."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import prefilter_by_keys
from farelake.operators.spans import within_spans
from farelake.schema import PICKUP, TRIP_KEY
from farelake.sources.store import Partitioning, Snapshot

BY_PICKUP_DAY = Partitioning(PICKUP, "day")


def read_batch_history(batch: DataFrame, snapshot: Snapshot, *tables: str) -> DataFrame:
    """Read rows that may match the batch's trips from tables partitioned with `BY_PICKUP_DAY`.

    Only the batch's day partitions are read. Their files are sorted by pickup time, so the scan also
    skips data outside the batch's time ranges. The result may include a few unrelated trips.
    """
    daily_bounds = batch.groupBy(BY_PICKUP_DAY.of_rows(batch)).agg(
        F.min(PICKUP), F.max(PICKUP)
    )
    bounds_by_day = {day: (start, end) for day, start, end in daily_bounds.collect()}
    predicate = within_spans(
        PICKUP, (bounds for day, bounds in bounds_by_day.items() if day)
    )
    if 0 in bounds_by_day:
        predicate |= F.isnull(PICKUP)
    history = reduce(
        DataFrame.union,
        (snapshot.read(table, bounds_by_day.keys()) for table in tables),
    )
    return prefilter_by_keys(history.filter(predicate), batch, TRIP_KEY)
