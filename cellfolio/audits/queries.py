"""Data quality reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.audits import deliveries, matching, values
from cellfolio.network.kpi import LTE
from cellfolio.session import run_concurrently
from cellfolio.sources import layouts
from cellfolio.sources.tables import read_table, read_tables
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.workspace import new_work_path


def probe_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each landed probe file for malformed lines and duplicate delivery before loading."""
    return deliveries.audit_files(read_table(spark, tables_dir, layouts.PROBE_LINES))


def feed_hour_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the hours in which a city's probe feed had no records or unusually low volume."""
    return deliveries.audit_hourly_completeness(
        {
            feed: read_table(spark, tables_dir, layout)
            for feed, layout in layouts.FEEDS.items()
        }
    )


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report probe arrival delays, to help decide how long a day stays open for corrections."""
    return deliveries.audit_late_arrivals(
        *read_tables(spark, tables_dir, layouts.HTTP, layouts.SIGNALLING)
    )


def numeric_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the missing and non-numeric values that the reports silently skip."""
    audited_layouts = [
        layout for layout in layouts.SOURCES if layout.name in values.NUMERIC_FIELDS
    ]
    return values.audit_numeric_fields(
        {
            layout.name: read_table(spark, tables_dir, layout)
            for layout in audited_layouts
        }
    )


def lte_counter_validation(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 4G counters to ``clean`` and ``quarantine`` tables and return the rejected rows."""
    output = output or new_work_path(spark, "lte-counters")
    counters_df = read_table(spark, tables_dir, layouts.LTE_COUNTERS)
    valid_df, rejected_df = values.validate_lte_counters(counters_df)
    _, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output}/clean"),
        lambda: write_table(rejected_df, f"{output}/quarantine"),
    )
    return quarantined_df.select(*LTE.unit, "period_start", "reason")


def lte_counter_blind_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cells that carried traffic in hours for which they reported no counters."""
    inputs = (layouts.LTE_COUNTERS, layouts.HTTP)
    return matching.find_unreported_hours(*read_tables(spark, tables_dir, *inputs))


def unknown_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cells that carry traffic but are missing from the site list."""
    inputs = (layouts.MEASUREMENTS, layouts.SIGNALLING, layouts.HTTP, layouts.SITES)
    return matching.find_unlisted_cells(*read_tables(spark, tables_dir, *inputs))


def subscriber_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile MSISDNs across sources and show which the subscriber table drops or duplicates."""
    inputs = (layouts.CONTRACTS, layouts.BILLING, layouts.HTTP, layouts.SIGNALLING)
    return matching.reconcile_msisdns(*read_tables(spark, tables_dir, *inputs))
