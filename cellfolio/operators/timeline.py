"""Per-key time series operators: previous-event lookups, as-of joins and range sums.

Inputs must have the key column and a ``time`` timestamp column. Work is partitioned by key and time
bucket to limit skew, so a hot key can be spread over as many tasks as it has buckets. Anchors (the
timestamps being looked up) and events are sorted together and scanned once, avoiding a range join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_or_zero, sum_columns
from cellfolio.functions.times import shift_timestamp, time_bucket_index
from cellfolio.operators.joins import prefilter_by_keys
from cellfolio.operators.rows import union_by_name
from cellfolio.storage.workspace import materialise

TIME_BUCKET_SIZE = timedelta(minutes=10)
_ZERO_DURATION = timedelta(0)


def with_previous_event(events: DataFrame, key: str) -> DataFrame:
    """Deduplicate events and add ``previous``, a struct of the key's preceding event, or null.

    Events are ordered by time and then by their other columns. Most predecessors are found within
    the same time bucket; only the first and last events of each bucket go through a second window
    to link across bucket boundaries.
    """
    order_cols = [
        "time",
        *(name for name in events.columns if name not in (key, "time")),
    ]
    bucket_window = Window.partitionBy(
        key, time_bucket_index("time", TIME_BUCKET_SIZE)
    ).orderBy(*order_cols)
    lagged_events = events.distinct().select(
        "*",
        F.lag(F.struct(*order_cols)).over(bucket_window).alias("previous"),
        F.lag("time").over(bucket_window).isNull().alias("_opens"),
        F.lead("time").over(bucket_window).isNull().alias("_closes"),
    )
    key_window = Window.partitionBy(key).orderBy(*order_cols)
    first_in_bucket = (
        lagged_events.filter(F.col("_opens") | F.col("_closes"))
        .withColumn("previous", F.lag(F.struct(*order_cols)).over(key_window))
        .filter("_opens")
    )
    return (
        lagged_events.filter(~F.col("_opens"))
        .unionByName(first_in_bucket)
        .drop("_opens", "_closes")
    )


def join_as_of(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    tolerance: timedelta,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return each distinct anchor with ``latest``, the key's last event at or before its time.

    ``latest`` is a struct of the event's time and ``value_cols``, or null if no event falls within
    ``tolerance`` before the anchor. Timestamp ties are broken by ``value_cols`` in ascending order,
    nulls last.
    """
    anchors = materialise(anchors.select(key, "time").distinct(), "moments")
    nulls_last = F.struct(
        *(field for name in value_cols for field in (F.isnull(name), name))
    )
    candidates = (
        prefilter_events_in_range(events, anchors, key, tolerance, _ZERO_DURATION)
        .groupBy(
            key, time_bucket_index("time", TIME_BUCKET_SIZE).alias("_slice"), "time"
        )
        .agg(F.min_by(F.struct("time", *value_cols), nulls_last).alias("_event"))
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("time", F.isnull("_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.col("_seen.time") >= shift_timestamp("time", -tolerance)
    return (
        union_by_name(
            candidates, _explode_time_buckets(anchors, tolerance, _ZERO_DURATION)
        )
        .withColumn("_seen", F.last("_event", ignorenulls=True).over(running_window))
        .filter(F.isnull("_event"))
        .groupBy(key, "time")
        .agg(F.max(F.when(within_tolerance, F.col("_seen"))).alias("latest"))
    )


def sum_events_in_range(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    tolerance: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum the integer ``sum_cols`` over events within ``tolerance`` of each distinct anchor.

    Each total is the running sum at the end of the anchor's range minus the running sum at its
    start, so the cost does not grow with the number of events in the range.
    """
    anchors = materialise(anchors.select(key, "time").distinct(), "moments")
    increments = (
        prefilter_events_in_range(events, anchors, key, tolerance, tolerance)
        .groupBy(
            key,
            time_bucket_index("time", TIME_BUCKET_SIZE).alias("_slice"),
            F.col("time").alias("_at"),
        )
        .agg(*sum_columns(*sum_cols), F.lit(0).alias("_sign"))
    )
    bounds = [
        F.struct(
            shift_timestamp("time", tolerance * sign).alias("_at"),
            F.lit(sign).alias("_sign"),
        )
        for sign in (-1, 1)
    ]
    boundary_rows = _explode_time_buckets(anchors, tolerance, tolerance).select(
        "*", F.inline(F.array(*bounds))
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_at", "_sign")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(increments, boundary_rows)
        .withColumns(
            {
                name: F.sum(name).over(running_window) * F.col("_sign")
                for name in sum_cols
            }
        )
        .filter(F.col("_sign") != 0)
        .groupBy(key, "time")
        .agg(*(sum_or_zero(name).alias(name) for name in sum_cols))
    )


def prefilter_events_in_range(
    events: DataFrame, anchors: DataFrame, key: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Prefilter events to the time buckets in range of their key's anchors, without shuffling them.

    The result may include out-of-range events. Key and bucket are hashed into a single join key to
    keep the lookup small. If it is still too large to broadcast, no events are filtered out;
    callers group them by key and bucket anyway.
    """
    bucket_id = F.xxhash64(key, "_slice").alias("_slice_id")
    anchor_buckets = (
        _explode_time_buckets(anchors, before, after).select(bucket_id).distinct()
    )
    bucketed_events = events.withColumn(
        "_slice", time_bucket_index("time", TIME_BUCKET_SIZE)
    ).select("*", bucket_id)
    return prefilter_by_keys(bucketed_events, anchor_buckets, "_slice_id").select(
        events.columns
    )


def _explode_time_buckets(
    anchors: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    first, last = (
        time_bucket_index(shift_timestamp("time", offset), TIME_BUCKET_SIZE)
        for offset in (-before, after)
    )
    return anchors.withColumn("_slice", F.explode(F.sequence(first, last)))
