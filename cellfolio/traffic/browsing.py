"""Browsing sessionization and HTTP quality by signal strength."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import (
    alias_columns,
    percentage,
    sum_or_zero,
    sum_columns,
)
from cellfolio.functions.text import blank_to_null, is_not_blank, numeric
from cellfolio.functions.times import event_time
from cellfolio.operators.joins import materialize_with_hot_keys
from cellfolio.operators.rows import union_by_name
from cellfolio.operators.sessions import (
    sessionize_slots,
    time_slot,
    span_aggs,
    with_session_no,
)
from cellfolio.radio.signal import signal_band
from cellfolio.traffic.quality import DownloadMetrics
from cellfolio.traffic.records import (
    has_successful_response,
    service_name,
    filter_valid_start_time,
)


def build_browsing_sessions(
    http: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per MSISDN and session, splitting on inactivity longer than ``gap``.

    Records are pre-aggregated by MSISDN, time slot and cell. Most MSISDNs have few such rows,
    which are sessionized and aggregated in one shuffle. For hot keys, only the time slots are
    sessionized, then joined back to the cell-level rows to count distinct cells.
    """
    intervals = filter_valid_start_time(http.filter(is_not_blank("msisdn"))).select(
        "msisdn",
        blank_to_null("eci").alias("cell"),
        F.col("time").alias("start"),
        F.greatest("time", event_time("endtime")).alias("end"),
        F.lit(1).alias("records"),
        has_successful_response().cast("int").alias("responded"),
        numeric("data_dl").alias("dl_bytes"),
    )
    agg_exprs = span_aggs("records", "responded", "dl_bytes")
    visits, hot_keys = materialize_with_hot_keys(
        intervals.groupBy("msisdn", time_slot(gap), "cell").agg(*agg_exprs),
        "cell-visits",
        "msisdn",
    )

    visits = hot_keys["msisdn"].tag(visits, "msisdn")
    is_hot_key = F.isnotnull("_salts")
    regular_visits = visits.filter(~is_hot_key)
    hot_key_visits = visits.filter(is_hot_key)
    hot_key_slots = sessionize_slots(hot_key_visits, "msisdn", gap).select(
        "msisdn", "slot", "session_no"
    )
    return union_by_name(
        _aggregate_sessions(with_session_no(regular_visits, "msisdn", gap)),
        _aggregate_sessions(hot_key_visits.join(hot_key_slots, ["msisdn", "slot"])),
    )


def _aggregate_sessions(visits: DataFrame) -> DataFrame:
    return (
        visits.groupBy("msisdn", "session_no")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            *sum_columns("records", "responded"),
            F.count_distinct("cell").alias("cells"),
            sum_or_zero("dl_bytes").alias("dl_bytes"),
        )
        .drop("session_no")
    )


def compute_quality_by_signal(http: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute response rate and download speed by service and the SIM's hourly signal band.

    Both inputs are pre-aggregated by SIM and hour to avoid join skew: even the busiest SIM has
    at most one row per service for each join key.
    """
    join_keys = ["imsi", "ds", "hs"]
    hourly_signal = (
        measurements.withColumnRenamed("xdr_imsi", "imsi")
        .filter(is_not_blank("imsi") & is_not_blank("ds") & is_not_blank("hs"))
        .groupBy(join_keys)
        .agg(F.avg(numeric("s_rsrp")).alias("rsrp"))
    )
    download_metrics = DownloadMetrics()
    hourly_traffic = (
        http.withColumns(
            {**download_metrics.fields(), "responded": has_successful_response()}
        )
        .groupBy(*join_keys, service_name())
        .agg(
            F.count("*").alias("records"),
            F.count_if("responded").alias("responses"),
            *alias_columns(download_metrics.totals()),
        )
    )
    return (
        hourly_traffic.join(hourly_signal, join_keys, "left")
        .groupBy(signal_band(F.col("rsrp")).alias("band"), "service")
        .agg(
            F.sum("records").alias("records"),
            percentage(F.sum("responses"), F.sum("records")).alias("response_pct"),
            F.try_divide(F.sum("large_bytes"), F.sum("large_ms")).alias("dl_rate"),
        )
    )
