"""Incrementally update per-SIM coverage metrics from a stream of radio measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellfolio.radio.coverage import compute_coverage_metrics, compute_coverage_totals
from cellfolio.storage.store import Store
from cellfolio.storage.upserts import KeyedTable
from cellfolio.streaming.sink import start_into_store

COVERAGE = KeyedTable("sim_coverage", key=("xdr_imsi",))


def start(
    samples: DataFrame, sites: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Run the batch job's aggregation on the stream, upserting only the SIMs that change.

    The state is one row of unrounded sums per SIM.
    """
    coverage = compute_coverage_metrics(compute_coverage_totals(samples, sites))
    return start_into_store(coverage, store_path, COVERAGE.upsert, every)


def current(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the six coverage metrics per SIM, over all samples since the stream started."""
    return COVERAGE.read(Store(spark, store_path))
