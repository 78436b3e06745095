"""Sessionize time spans without running a window over individual records.

Spans that start in the same gap-sized time bucket always belong to the same session. Records can
therefore be pre-aggregated by key and bucket, so the session window processes at most one row per
key and bucket, regardless of how many records the key has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_columns
from cellfolio.functions.times import to_millis, time_bucket_index


def time_slot(gap: timedelta) -> Column:
    """Return the time bucket index of a span's ``start``, aliased as ``slot``."""
    return time_bucket_index("start", gap).alias("slot")


def span_aggs(*sum_cols: str) -> list[Column]:
    """Return aggregations that merge spans: earliest start, latest end and sums of ``sum_cols``."""
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *sum_columns(*sum_cols),
    ]


def with_session_no(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a per-key ``session_no``. All spans for a key go to a single window partition.

    ``spans`` must have ``start`` and ``end`` timestamps with ``end >= start``. A span begins a new
    session if it starts more than ``gap`` after the latest end of the key's earlier spans.
    """
    window = Window.partitionBy(key).orderBy("start")
    latest_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_opens",
            F.unix_millis("start") - F.unix_millis(latest_end) > to_millis(gap),
        )
        .withColumn("session_no", F.count_if("_opens").over(window))
        .drop("_opens")
    )


def sessionize_slots(
    spans: DataFrame, key: str, gap: timedelta, *sum_cols: str
) -> DataFrame:
    """Aggregate spans by key and time bucket with :func:`span_aggs`, and add ``session_no``."""
    return with_session_no(
        spans.groupBy(key, time_slot(gap)).agg(*span_aggs(*sum_cols)), key, gap
    )


def sessionize(spans: DataFrame, key: str, gap: timedelta, *sum_cols: str) -> DataFrame:
    """Return one span per session. Pass the result back in with new spans to extend sessions."""
    buckets = sessionize_slots(spans, key, gap, *sum_cols)
    return (
        buckets.groupBy(key, "session_no").agg(*span_aggs(*sum_cols)).drop("session_no")
    )
