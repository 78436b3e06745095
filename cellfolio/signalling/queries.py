"""Signalling reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfolio.signalling import causes, drops
from cellfolio.signalling.identity import resolve_identities
from cellfolio.sources.layouts import HTTP, SIGNALLING, SITES
from cellfolio.sources.tables import read_table, read_tables


def emergency_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count dropped connections per (IMSI, MSISDN), matching the subscriber table."""
    return drops.count_drops(*read_tables(spark, tables_dir, SIGNALLING, SITES))


def hospital_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count dropped connections per (IMSI, MSISDN) in hospital cells only."""
    return drops.count_hospital_drops(
        *read_tables(spark, tables_dir, SIGNALLING, SITES)
    )


def handset_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the drop rate and HTTP success rate per handset model, to identify faulty models."""
    return causes.compute_quality_by_handset_model(
        *read_tables(spark, tables_dir, SIGNALLING, HTTP)
    )


def drop_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the subscriber's latest HTTP request in the five minutes before each drop."""
    return causes.activity_before_drops(
        *read_tables(spark, tables_dir, SIGNALLING, HTTP)
    )


def identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group linked phone numbers, SIMs and handsets, to track SIM swaps and shared devices."""
    return resolve_identities(read_table(spark, tables_dir, SIGNALLING))
