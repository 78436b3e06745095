"""Incrementally update daily KPIs for each 4G cell from a stream of hourly counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.network.kpi import LTE, parse_counter_periods
from cellfolio.operators.rows import make_additive_merge
from cellfolio.storage.store import Store, Table
from cellfolio.streaming.sink import start_into_store

CELL_DAYS = Table("cell_days", partition_by="stat_day")
_KEY = (*LTE.unit, "stat_day")


def start(
    counters: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Add each batch's counters to the daily cell totals. Late rows update their event date."""
    return start_into_store(
        parse_counter_periods(counters), store_path, _merge_counters, every
    )


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the report count and the four KPIs per cell and day."""
    return (
        Store(spark, store_path)
        .read(CELL_DAYS)
        .select(*_KEY, "reports", *LTE.indicators())
    )


def _merge_counters(store: Store, counters: DataFrame) -> None:
    totals = counters.groupBy(*_KEY).agg(
        F.count("*").alias("reports"), *LTE.counter_sums()
    )
    store.merge(CELL_DAYS, totals, make_additive_merge(*_KEY))
