"""Incremental jobs and SQL access over a directory of Parquet tables.

Pass an incremental job the same ``output`` on every run to process only new data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellfolio.plans import (
    customer_exports,
    daily_coverage,
    http_increments,
    persona_upkeep,
)
from cellfolio.plans.erasure import ERASED_LAYOUTS, erase_churned_subscribers
from cellfolio.sources.layouts import (
    CONTRACTS,
    HTTP,
    MEASUREMENTS,
    PROBE_LINES,
    SOURCES,
)
from cellfolio.sources.tables import read_table
from cellfolio.sources.views import register_sources
from cellfolio.storage.store import Store
from cellfolio.storage.workspace import new_work_path
from cellfolio.subscribers.persona import PersonaSources
from cellfolio.subscribers.queries import DEFAULT_AS_OF

# Quick profile of each source: row count, distinct entities and the mean of one numeric field.
SOURCE_OVERVIEW_SQL = """
WITH readings (source, subject_kind, subject, field, reading) AS (
    SELECT 'gsm_counters', 'cell', lac || '/' || ci, 'tch_all', tch_all FROM gsm_counters
    UNION ALL
    SELECT 'wcdma_counters', 'station', rnc_id || '/' || wbts_id, 'rrc_all', rrc_all
    FROM wcdma_counters
    UNION ALL
    SELECT 'lte_counters', 'cell', lncel_enb_id || '/' || lncel_lcr_id, 'rrc_att', rrc_att
    FROM lte_counters
    UNION ALL
    SELECT 'subscriber_contracts', 'number', msisdn, 'duration', duration FROM subscriber_contracts
    UNION ALL
    SELECT 'monthly_billing', 'number', msisdn, 'arpu', arpu FROM monthly_billing
    UNION ALL
    SELECT 'xdr_s1u_http', 'number', msisdn, 'data_dl', data_dl FROM xdr_s1u_http
    UNION ALL
    SELECT 'xdr_s1_mme', 'sim', imsi, 'hs', hs FROM xdr_s1_mme
    UNION ALL
    SELECT 'mro_locate', 'sim', xdr_imsi, 's_rsrp', s_rsrp FROM mro_locate
    UNION ALL
    SELECT 'cfg_siteinfo', 'cell', eci, 'latitude', latitude FROM cfg_siteinfo
)
SELECT source, count(*) AS records,
       subject_kind, count(DISTINCT blank_to_null(subject)) AS subjects,
       field, count(as_number(reading)) AS numeric_values, avg(as_number(reading)) AS mean_value
FROM readings
GROUP BY source, subject_kind, field
"""


def analyst_sql(
    spark: SparkSession, tables_dir: str, statement: str = SOURCE_OVERVIEW_SQL
) -> DataFrame:
    """Register the nine sources as views and run a SQL statement, by default a source overview."""
    sources = {layout.name: read_table(spark, tables_dir, layout) for layout in SOURCES}
    register_sources(spark, sources)
    return spark.sql(statement)


def http_quality_upkeep(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new daily deliveries into the stored per-MSISDN HTTP metrics."""
    output = output or new_work_path(spark, "http-measures")
    http_increments.merge_deliveries(read_table(spark, tables_dir, HTTP), output)
    return http_increments.read_current_metrics(spark, output)


def persona_refresh(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Create the subscriber table if it does not exist, then update it from late probe files."""
    output = output or new_work_path(spark, "persona")
    sources = PersonaSources.from_tables(spark, tables_dir)
    if not Store(spark, output).version:
        persona_upkeep.create(sources, as_of, output)
    persona_upkeep.refresh(
        read_table(spark, tables_dir, PROBE_LINES), sources.sites, output
    )
    return persona_upkeep.read_current_persona(spark, output)


def coverage_late_backfill(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Create the daily coverage table if needed, then backfill the days affected by late files."""
    output = output or new_work_path(spark, "daily-coverage")
    if not Store(spark, output).version:
        daily_coverage.create(read_table(spark, tables_dir, MEASUREMENTS), output)
    daily_coverage.backfill(read_table(spark, tables_dir, PROBE_LINES), output)
    return daily_coverage.read_current_coverage(spark, output)


def profile_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert successive exports into the current customers table, removing churned customers."""
    output = output or new_work_path(spark, "customers")
    customer_exports.merge_customers(read_table(spark, tables_dir, CONTRACTS), output)
    return customer_exports.read_current_customers(spark, output)


def package_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each MSISDN's tariff from successive exports."""
    output = output or new_work_path(spark, "tariff-history")
    customer_exports.merge_tariffs(read_table(spark, tables_dir, CONTRACTS), output)
    return customer_exports.read_tariff_history(spark, output)


def leaver_erasure(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Copy customer, survey and probe tables without churned subscribers; return audit counts."""
    tables = {
        layout.name: read_table(spark, tables_dir, layout) for layout in ERASED_LAYOUTS
    }
    return erase_churned_subscribers(tables, output or new_work_path(spark, "erased"))
