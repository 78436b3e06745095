"""A day-ahead forecast of each 4G cell's hourly connection attempts."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import numeric
from cellfolio.functions.times import from_epoch_hour
from cellfolio.network.kpi import LTE, parse_counter_periods
from cellfolio.operators.rows import with_columns_evaluated_once


def backtest_last_day(counters: DataFrame) -> DataFrame:
    """Forecast the latest day's 24 hours from earlier days and return forecast and actual load.

    Each cell has its own daily seasonality, so the forecast is the cell's median load for that
    hour of day, which is robust to a single outage or spike. Hours with no history fall back to
    the mean of the cell's other hourly medians.
    """
    attempts = F.col("attempts")
    parsed = with_columns_evaluated_once(
        parse_counter_periods(counters), attempts=numeric("rrc_att")
    )
    valid_counters = parsed.filter(attempts >= 0)
    test_day = F.lit(valid_counters.agg(F.max("stat_day")).first()[0]).cast("date")

    load = F.col("load")
    is_test_day = F.col("stat_day") == test_day
    load_profiles = (
        valid_counters.groupBy(
            *LTE.unit, "stat_day", F.pmod("hour_no", F.lit(24)).alias("hour")
        )
        .agg(F.max(attempts).alias("load"))
        .groupBy(*LTE.unit, "hour")
        .agg(
            F.median(F.when(~is_test_day & (load < inf), load)).alias("usual"),
            F.max(F.when(is_test_day, load)).alias("actual"),
            F.bool_or(~is_test_day).alias("has_history"),
        )
        .groupBy(*LTE.unit)
        .agg(
            F.collect_list(F.struct("hour", F.struct("usual", "actual"))).alias(
                "hours"
            ),
            F.avg("usual").alias("level"),
            F.bool_or("has_history").alias("has_history"),
        )
    )
    hour_stats = F.try_element_at(F.map_from_entries("hours"), "hour")
    return (
        load_profiles.filter("has_history")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            *LTE.unit,
            from_epoch_hour(
                F.unix_date(test_day).cast("long") * 24 + F.col("hour")
            ).alias("hour_start"),
            hour_stats["actual"].alias("actual"),
            F.coalesce(hour_stats["usual"], "level", F.lit(0.0)).alias("forecast"),
        )
    )
