"""HTTP reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.functions.text import is_not_blank
from cellfolio.sources.layouts import HTTP, MEASUREMENTS
from cellfolio.sources.tables import read_table, read_tables
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.workspace import new_work_path
from cellfolio.traffic import browsing, hosts, mobility, sketches, usage
from cellfolio.traffic.quality import (
    DownloadMetrics,
    ServiceMetrics,
    UsageMetrics,
    summarise_http,
)
from cellfolio.traffic.records import MESSAGING, PAYMENT


def http_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all twenty HTTP quality and usage metrics per MSISDN."""
    return summarise_http(read_table(spark, tables_dir, HTTP))


def cell_http_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the twenty HTTP metrics per cell, to check if a subscriber's issue is cell-wide."""
    return summarise_http(
        read_table(spark, tables_dir, HTTP).filter(is_not_blank("eci")), key="eci"
    )


def payment_service_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute success rates and latencies of payment traffic per MSISDN."""
    return summarise_http(
        read_table(spark, tables_dir, HTTP), [ServiceMetrics({"p": PAYMENT})]
    )


def messaging_service_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute success rates and latencies of instant messaging traffic per MSISDN."""
    return summarise_http(
        read_table(spark, tables_dir, HTTP), [ServiceMetrics({"c": MESSAGING})]
    )


def download_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the throughput of each MSISDN's large downloads and the percentage that were slow."""
    return summarise_http(read_table(spark, tables_dir, HTTP), [DownloadMetrics()])


def app_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records per MSISDN in each of the six usage categories."""
    return summarise_http(read_table(spark, tables_dir, HTTP), [UsageMetrics()])


def app_rule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find application codes that match no usage category or more than one."""
    return usage.find_rule_gaps_and_overlaps(read_table(spark, tables_dir, HTTP))


def subscriber_interest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each MSISDN's usage categories and compare them with the whole customer base."""
    return usage.compute_interest_tags(read_table(spark, tables_dir, HTTP))


def slowest_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the twenty slowest hosts per service, to distinguish server from network issues."""
    return hosts.find_slowest_hosts_per_service(read_table(spark, tables_dir, HTTP))


def approx_heavy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hosts that receive at least 0.5% of all requests."""
    return hosts.find_heavy_hitter_hosts(read_table(spark, tables_dir, HTTP))


def approx_active_sims(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write HLL sketches per cell and day, then estimate active SIMs, including cube totals."""
    stored_sketches = write_table(
        sketches.build_sim_sketches(read_table(spark, tables_dir, HTTP)),
        output or new_work_path(spark, "sim-sketches"),
    )
    return sketches.estimate_distinct_sims(stored_sketches.cube("eci", "ds"))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail latencies, which averages hide, per cell and service."""
    return sketches.compute_latency_percentiles(read_table(spark, tables_dir, HTTP))


def browsing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize HTTP activity per MSISDN, with traffic volume and response counts."""
    return browsing.build_browsing_sessions(read_table(spark, tables_dir, HTTP))


def quality_by_signal_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute HTTP success rate and download speed by the SIM's signal band in the same hour."""
    return browsing.compute_quality_by_signal(
        *read_tables(spark, tables_dir, HTTP, MEASUREMENTS)
    )


def cell_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count SIM moves per origin-destination cell pair, for network planning."""
    return mobility.aggregate_transitions(read_table(spark, tables_dir, HTTP))


def ping_pong_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cell pairs with ping-pong handovers, for handover tuning."""
    return mobility.detect_ping_pongs(read_table(spark, tables_dir, HTTP))


def cell_mobility_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score cells by PageRank centrality in the transition graph, to prioritise maintenance."""
    return mobility.compute_cell_pagerank(read_table(spark, tables_dir, HTTP))
