"""Correlate the HTTP and signalling streams to find payments made around a dropped connection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.functions.columns import alias_columns
from cellfolio.functions.text import is_not_blank
from cellfolio.functions.times import to_epoch_hour, shift_timestamp, to_utc_date
from cellfolio.operators.rows import union_by_name
from cellfolio.operators.timeline import prefilter_events_in_range, sum_events_in_range
from cellfolio.session import run_concurrently
from cellfolio.signalling.drops import get_sim_drops
from cellfolio.storage.store import Store, Table
from cellfolio.storage.upserts import KeyedTable
from cellfolio.streaming.sink import start_into_store, with_batch_cached
from cellfolio.traffic.records import has_successful_response, get_timestamped_payments

DROPS = Table("drops", partition_by="day", cluster_by="hour")
PAYMENTS = Table("payments", partition_by="day", cluster_by="hour")
MATCHES = KeyedTable("matches", key=("imsi", "time"))
MATCH_WINDOW = timedelta(seconds=60)


def start(
    signalling: DataFrame, http: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Store incoming drops and payments, and recompute counts for drops a batch may affect.

    Results do not depend on arrival order or on the lag between the feeds. Each batch reads only
    the stored hours near its events, and upserts only the recomputed drops.
    """
    payments = get_timestamped_payments(http.filter(is_not_blank("imsi")))
    is_failed = (~has_successful_response()).alias("failed")
    events = union_by_name(
        get_sim_drops(signalling).withColumn("is_drop", F.lit(True)),
        payments.select("imsi", "time", F.lit(False).alias("is_drop"), is_failed),
    )
    enriched_events = events.withColumns(
        {"day": to_utc_date("time"), "hour": to_epoch_hour("time")}
    )
    return start_into_store(
        enriched_events, store_path, _match_payments_to_drops, every
    )


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return total and failed payment counts for drops with payments within ``MATCH_WINDOW``."""
    return MATCHES.read(Store(spark, store_path)).withColumnRenamed("time", "drop_time")


@with_batch_cached
def _match_payments_to_drops(store: Store, events: DataFrame) -> None:
    key_columns = ["imsi", "time", "day", "hour"]
    count_aggs = {"payments": F.count("*"), "failed_payments": F.count_if("failed")}
    drops = events.filter("is_drop").select(key_columns).distinct()
    payments = (
        events.filter("NOT is_drop")
        .groupBy(key_columns)
        .agg(*alias_columns(count_aggs))
    )
    # A new payment affects drops within MATCH_WINDOW, whose other payments are within twice that.
    time_bounds = events.select(
        F.explode(
            F.array(*(shift_timestamp("time", MATCH_WINDOW * n) for n in (-2, 2)))
        )
    )
    new_drops, new_payments, (days, hours) = run_concurrently(
        store.spark,
        lambda: store.append(DROPS, DROPS.arranged(drops)),
        lambda: store.append(PAYMENTS, PAYMENTS.arranged(payments)),
        time_bounds.agg(
            *map(
                F.collect_set, (to_utc_date("col").cast("string"), to_epoch_hour("col"))
            )
        ).first,
    )

    drops, payments = (
        store.read(table, days).filter(F.col("hour").isin(hours))
        for table in (DROPS, PAYMENTS)
    )
    # A drop can be recomputed only if the loaded hours cover its entire match window.
    is_covered = [
        to_epoch_hour(shift_timestamp("time", MATCH_WINDOW * n)).isin(hours)
        for n in (-1, 1)
    ]
    affected_drops = prefilter_events_in_range(
        drops.filter(is_covered[0] & is_covered[1]),
        new_payments,
        "imsi",
        MATCH_WINDOW,
        MATCH_WINDOW,
    )
    updated_counts = sum_events_in_range(
        union_by_name(new_drops, affected_drops),
        payments,
        "imsi",
        MATCH_WINDOW,
        list(count_aggs),
    )
    MATCHES.upsert(store, updated_counts.filter(F.col("payments") > 0))
