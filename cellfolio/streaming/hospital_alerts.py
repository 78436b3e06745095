"""Raise an alert when a hospital cell drops several connections within a clock hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.functions.times import to_epoch_hour, from_epoch_hour, to_utc_date
from cellfolio.operators.joins import join_lookup
from cellfolio.operators.rows import make_upsert_merge
from cellfolio.signalling.drops import get_hospital_cells, get_timestamped_drops
from cellfolio.storage.store import Store, Table
from cellfolio.streaming.sink import start_into_store

ALERTS = Table("alerts", partition_by="day")
MIN_DROPS = 2


def start(
    signalling: DataFrame, sites: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one alert per cell and hour.

    The streaming state holds one row per hospital cell and hour with at least one drop.
    """
    drops = get_timestamped_drops(signalling).select("seci", "time")
    alerts = (
        join_lookup(drops, get_hospital_cells(sites), "seci", "inner")
        .groupBy(
            F.col("seci").alias("eci"),
            from_epoch_hour(to_epoch_hour("time")).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("drops"),
            F.min("time").alias("first_drop"),
            F.max("time").alias("last_drop"),
        )
        .filter(F.col("drops") >= MIN_DROPS)
    )
    return start_into_store(alerts, store_path, _upsert_alerts, every)


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the current alerts, each with its drop count and first and last drop times."""
    return Store(spark, store_path).read(ALERTS).drop("day")


def _upsert_alerts(store: Store, alerts: DataFrame) -> None:
    alerts_with_day = alerts.withColumn("day", to_utc_date("hour_start"))
    store.merge(ALERTS, alerts_with_day, make_upsert_merge("eci", "hour_start"))
