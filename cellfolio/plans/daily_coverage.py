"""Maintain a table of coverage per cell and day, backfilled from late measurement files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_columns
from cellfolio.functions.text import is_not_blank
from cellfolio.functions.times import compact_day
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.radio.signal import filter_valid_rsrp, signal_aggs
from cellfolio.sources.probes import parse_feed_records
from cellfolio.storage.ledger import claim_new_deliveries
from cellfolio.storage.store import Store, Table

DAILY_COVERAGE = Table("daily_coverage", partition_by="ds")
# Distinct SIM counts are not additive, so the totals are stored per SIM.
SIM_TOTALS = Table("sim_totals", partition_by="ds")


def create(samples: DataFrame, store_path: str) -> None:
    """Write the first version of the table."""
    store = Store(samples.sparkSession, store_path)
    if store.version:
        raise FileExistsError(f"{store_path} already holds a daily coverage table")
    _add_samples(store, samples)


def backfill(lines: DataFrame, store_path: str) -> list[str]:
    """Ingest measurement lines from unprocessed files and return the date partitions rewritten."""
    store = Store(lines.sparkSession, store_path)
    new_lines = claim_new_deliveries(
        store, lines.filter(F.col("feed") == "mr"), "file_name"
    )
    return (
        []
        if new_lines is None
        else _add_samples(store, parse_feed_records(new_lines, "mr"))
    )


def read_current_coverage(spark: SparkSession, store_path: str) -> DataFrame:
    """Return sample, weak sample and distinct SIM counts and mean RSRP per day and cell."""
    return Store(spark, store_path).read(DAILY_COVERAGE)


def _add_samples(store: Store, samples: DataFrame) -> list[str]:
    totals = (
        filter_valid_rsrp(samples.filter(is_not_blank("s_cell_id")))
        .groupBy("ds", "s_cell_id", "sim")
        .agg(*signal_aggs())
    )
    valid_totals = (
        with_columns_evaluated_once(totals, day=compact_day("ds"))
        .dropna(subset="day")
        .drop("day")
    )
    affected_days = sorted(
        SIM_TOTALS.partitions_of(store.append(SIM_TOTALS, valid_totals))
    )
    daily_coverage = (
        store.read(SIM_TOTALS, affected_days)
        .groupBy("ds", "s_cell_id")
        .agg(
            *sum_columns("samples", "weak_samples"),
            F.count_distinct("sim").alias("sims"),
            (F.sum("rsrp_sum") / F.sum("samples")).alias("mean_rsrp"),
        )
    )
    store.replace(DAILY_COVERAGE, daily_coverage.hint("rebalance", "ds"), affected_days)
    store.commit()
    return affected_days
