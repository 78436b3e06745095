"""Network reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.network import daily, incidents
from cellfolio.network.kpi import GSM, LTE, TECHNOLOGIES, WCDMA, build_kpi_report
from cellfolio.network.scorecard import build_scorecard
from cellfolio.network.sites import build_cell_master
from cellfolio.sources.layouts import (
    HTTP,
    LTE_COUNTERS,
    MEASUREMENTS,
    SIGNALLING,
    SITES,
)
from cellfolio.sources.tables import read_table, read_tables
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.workspace import new_work_path


def gsm_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the voice connect rate of each 2G cell."""
    return build_kpi_report(read_table(spark, tables_dir, GSM.layout), GSM)


def wcdma_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the voice connect rate of each 3G station."""
    return build_kpi_report(read_table(spark, tables_dir, WCDMA.layout), WCDMA)


def lte_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the connect rate, voice fallback success rate and packet loss of each 4G cell."""
    return build_kpi_report(read_table(spark, tables_dir, LTE.layout), LTE)


def lte_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the four daily 4G KPIs at cell, station and network level, for drill-down."""
    return daily.compute_kpi_rollup(read_table(spark, tables_dir, LTE_COUNTERS))


def connect_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily 2G, 3G and 4G connect rates, with counts of underperforming units."""
    return daily.compute_daily_connect_rates(
        [
            (network, read_table(spark, tables_dir, network.layout))
            for network in TECHNOLOGIES
        ]
    )


def worst_lte_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten 4G cells with the lowest connect rate per city and day, to plan repairs."""
    return daily.find_worst_cells(*read_tables(spark, tables_dir, LTE_COUNTERS, SITES))


def lte_busy_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each 4G cell's daily busy hour and its KPIs, for capacity planning."""
    return daily.find_busy_hours(read_table(spark, tables_dir, LTE_COUNTERS))


def lte_degradation_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return runs of three or more consecutive hours in which a 4G cell had a low connect rate."""
    return incidents.find_degradation_episodes(
        read_table(spark, tables_dir, LTE_COUNTERS)
    )


def degradation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the subscribers affected by each degradation episode, to rank incidents by impact."""
    return incidents.episode_impact(*read_tables(spark, tables_dir, LTE_COUNTERS, HTTP))


def lte_loss_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hours in which a 4G cell's downlink packet loss was far above its baseline."""
    return incidents.detect_loss_anomalies(read_table(spark, tables_dir, LTE_COUNTERS))


def cell_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per active 4G cell with connect rate, signal, drop and HTTP metrics."""
    return build_scorecard(
        *read_tables(
            spark, tables_dir, LTE_COUNTERS, MEASUREMENTS, SIGNALLING, HTTP, SITES
        )
    )


def site_master(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the site list deduplicated by cell, flagging cells with conflicting listings."""
    cells = build_cell_master(read_table(spark, tables_dir, SITES))
    return write_table(cells, output or new_work_path(spark, "site-master"))
