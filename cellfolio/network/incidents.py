"""Detection of degradation episodes and packet loss anomalies in 4G cells.

Counters are pre-aggregated by cell and clock hour, so a window partitioned by cell holds at most
one row per hour, regardless of the reporting frequency.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage, sum_or_zero
from cellfolio.functions.text import blank_to_null, numeric
from cellfolio.functions.times import to_epoch_hour, from_epoch_hour
from cellfolio.network.kpi import LTE, parse_counter_periods, with_eci
from cellfolio.operators.joins import join_lookup, prefilter_by_keys
from cellfolio.operators.rows import union_by_name, with_columns_evaluated_once
from cellfolio.storage.workspace import materialise
from cellfolio.traffic.records import has_successful_response, filter_valid_start_time

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def find_degradation_episodes(
    counters: DataFrame,
    rate_threshold: float = 95.0,
    min_hours: int = 3,
    cell: Sequence[str] = LTE.unit,
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with a low connect rate.

    An episode ends when an hour is missing, has a null rate or reaches ``rate_threshold``.
    """
    degraded_hours = (
        parse_counter_periods(counters)
        .groupBy(*cell, "hour_no")
        .agg(*LTE.counter_sums())
        .select(*cell, "hour_no", LTE.indicator("wl_conn"))
        .filter(F.col("wl_conn") < rate_threshold)
    )
    # Gaps and islands: the hour minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy(*cell).orderBy("hour_no"))
    return (
        degraded_hours.withColumn("episode", F.col("hour_no") - row_number)
        .groupBy(*cell, "episode")
        .agg(
            from_epoch_hour(F.min("hour_no")).alias("first_hour"),
            from_epoch_hour(F.max("hour_no")).alias("last_hour"),
            F.count("*").cast("int").alias("hour_count"),
            F.min("wl_conn").alias("worst_wl_conn"),
        )
        .filter(F.col("hour_count") >= min_hours)
        .drop("episode")
    )


def episode_impact(counters: DataFrame, http: DataFrame) -> DataFrame:
    """Compute affected subscribers, HTTP record count and success rate per degradation episode.

    Episodes are exploded to one row per hour so they match the HTTP records with an equi-join.
    """
    episodes = materialise(
        find_degradation_episodes(with_eci(counters), cell=["eci"]), "episodes"
    )
    hour_range = F.sequence(to_epoch_hour("first_hour"), to_epoch_hour("last_hour"))
    join_key = F.struct("eci", "hour_no").alias("cell_hour")
    episode_hours = episodes.withColumn("hour_no", F.explode(hour_range)).select(
        *episodes.columns, join_key
    )

    records = (
        filter_valid_start_time(http)
        .withColumn("hour_no", to_epoch_hour("time"))
        .select(
            join_key,
            blank_to_null("msisdn").alias("number"),
            has_successful_response().alias("responded"),
        )
    )
    subscriber_usage = (
        prefilter_by_keys(records, episode_hours, "cell_hour")
        .groupBy("cell_hour", "number")
        .agg(F.count("*").alias("records"), F.count_if("responded").alias("responses"))
    )
    return (
        union_by_name(
            episodes, join_lookup(subscriber_usage, episode_hours, "cell_hour", "inner")
        )
        .groupBy(episodes.columns)
        .agg(
            F.count_distinct("number").alias("subscribers"),
            sum_or_zero("records").alias("http_records"),
            percentage(F.sum("responses"), F.sum("records")).alias("response_pct"),
        )
    )


def detect_loss_anomalies(
    counters: DataFrame, min_score: float = 5.0, min_hours: int = 24
) -> DataFrame:
    """Return the hours in which downlink packet loss is far above the cell's baseline.

    The score uses the median and the median absolute deviation (MAD), which are robust to
    outliers. Cells with fewer than ``min_hours`` hours of data or a MAD of zero are skipped.
    """
    packets = with_columns_evaluated_once(
        parse_counter_periods(counters), lost=numeric("down"), sent=numeric("down_all")
    )
    hourly_loss = (
        packets.filter((F.col("lost") >= 0) & (F.col("sent") > 0))
        .groupBy(*LTE.unit, from_epoch_hour("hour_no").alias("hour_start"))
        .agg(percentage(F.sum("lost"), F.sum("sent")).alias("loss_pct"))
    )
    window = Window.partitionBy(*LTE.unit)
    deviation = F.col("loss_pct") - F.col("median_pct")
    return (
        hourly_loss.withColumns(
            {
                "hours": F.count("*").over(window),
                "median_pct": F.median("loss_pct").over(window),
            }
        )
        .withColumn("mad_pct", F.median(F.abs(deviation)).over(window))
        .withColumn("score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("mad_pct")))
        .filter((F.col("hours") >= min_hours) & (F.col("score") > min_score))
        .drop("hours")
    )
