"""Detect SIMs with repeated connection drops within minutes of each other."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.functions.times import shift_timestamp, to_utc_date
from cellfolio.operators.joins import join_lookup
from cellfolio.operators.sessions import sessionize
from cellfolio.signalling.drops import get_sim_drops
from cellfolio.storage.store import Store, Table
from cellfolio.storage.upserts import KeyedTable
from cellfolio.streaming.sink import start_into_store

DROPS = Table("drops", partition_by="day")
# Stored runs are split at midnight, so a new drop affects only the runs for its SIM and day.
RUNS = KeyedTable("runs", key=("imsi", "day"))
MAX_GAP = timedelta(minutes=10)


def start(
    signalling: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that re-sessionizes each SIM and day with new drops, including late ones."""
    drops = get_sim_drops(signalling).withColumn("day", to_utc_date("time"))
    return start_into_store(drops, store_path, _update_drop_runs, every)


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return all runs of two or more drops, with consecutive drops at most ``MAX_GAP`` apart."""
    runs = RUNS.read(Store(spark, store_path)).drop("day")
    near_midnight = to_utc_date(shift_timestamp("start", -MAX_GAP)) != to_utc_date(
        shift_timestamp("end", MAX_GAP)
    )
    return (
        runs.filter(~near_midnight)
        .unionByName(sessionize(runs.filter(near_midnight), "imsi", MAX_GAP, "drops"))
        .filter(F.col("drops") >= 2)
        .withColumnsRenamed({"start": "first_drop", "end": "last_drop"})
    )


def _update_drop_runs(store: Store, drops: DataFrame) -> None:
    sim_day = F.struct(*RUNS.key).alias("sim_day")
    new_drops = store.append(DROPS, drops.distinct())
    same_day_drops = store.read(DROPS, DROPS.partitions_of(new_drops)).select(
        sim_day, "time"
    )
    affected_drops = join_lookup(
        same_day_drops, new_drops.select(sim_day).distinct(), "sim_day", "left_semi"
    )
    intervals = affected_drops.distinct().selectExpr(
        "sim_day", "time AS start", "time AS end", "1 AS drops"
    )
    runs = sessionize(intervals, "sim_day", MAX_GAP, "drops")
    RUNS.upsert(store, runs.select("sim_day.*", "start", "end", "drops"))
