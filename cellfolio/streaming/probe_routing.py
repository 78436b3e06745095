"""Route incoming probe lines to per-feed tables, and rejected lines to a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellfolio.functions.times import day_partition_value
from cellfolio.operators.rows import union_by_name
from cellfolio.session import run_concurrently
from cellfolio.sources.layouts import FEEDS
from cellfolio.sources.probes import parse_feed_records, get_rejected_lines
from cellfolio.storage.store import Store, Table
from cellfolio.streaming.sink import start_into_store, with_batch_cached

FEED_TABLES = {
    feed: Table(layout.name, partition_by="ds_day") for feed, layout in FEEDS.items()
}
QUARANTINE = Table("quarantine")


def start(
    lines: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Write each line to exactly one of the four tables, committing all four atomically."""
    return start_into_store(lines, store_path, _route_lines, every)


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return line counts per feed: ``loaded`` by day, and ``quarantined`` in total."""
    store = Store(spark, store_path)
    loaded = (
        store.read(table).select(
            F.lit(feed).alias("feed"), F.lit("loaded").alias("outcome"), "ds"
        )
        for feed, table in FEED_TABLES.items()
    )
    quarantined = store.read(QUARANTINE).select(
        "feed", F.lit("quarantined").alias("outcome")
    )
    all_lines = union_by_name(*loaded, quarantined)
    return all_lines.groupBy("feed", "outcome", "ds").agg(
        F.count("*").alias("line_count")
    )


@with_batch_cached
def _route_lines(store: Store, lines: DataFrame) -> None:
    routes = {QUARANTINE: get_rejected_lines(lines)}
    for feed, table in FEED_TABLES.items():
        routes[table] = parse_feed_records(lines, feed).withColumn(
            "ds_day", day_partition_value("ds")
        )
    run_concurrently(
        store.spark, *(partial(store.append, *route) for route in routes.items())
    )
