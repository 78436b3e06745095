"""The subscriber table: profile, spend, HTTP experience, drops and coverage per MSISDN and SIM."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from cellfolio.functions.columns import alias_columns
from cellfolio.operators.joins import HotKeys, join_salted, materialize_with_hot_keys
from cellfolio.radio.coverage import sim_coverage
from cellfolio.session import run_concurrently
from cellfolio.signalling.drops import count_drops
from cellfolio.sources.layouts import (
    BILLING,
    CONTRACTS,
    HTTP,
    MEASUREMENTS,
    SIGNALLING,
    SITES,
)
from cellfolio.sources.tables import read_tables
from cellfolio.subscribers.billing import build_spend_summary
from cellfolio.subscribers.profile import build_profiles
from cellfolio.traffic.quality import summarise_http

PERSONA_LAYOUTS = (CONTRACTS, BILLING, HTTP, SIGNALLING, MEASUREMENTS, SITES)


@dataclass(frozen=True)
class PersonaSources:
    """The six inputs of the subscriber table, in the order of ``PERSONA_LAYOUTS``."""

    contracts: DataFrame
    billing: DataFrame
    http: DataFrame
    signalling: DataFrame
    samples: DataFrame
    sites: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "PersonaSources":
        """Read the inputs from a directory of Parquet tables."""
        return cls(*read_tables(spark, tables_dir, *PERSONA_LAYOUTS))


@dataclass(frozen=True)
class SiteRules:
    """Optional corrections to how the site list is applied. Defaults preserve published figures.

    Attributes:
        dedupe_sites: deduplicate cells in the site list to avoid double-counting samples and drops.
        hospital_only: count only drops in hospital cells as ``emergency_drop``.
    """

    dedupe_sites: bool = False
    hospital_only: bool = False


def build_persona(
    sources: PersonaSources, as_of: date, rules: SiteRules = SiteRules()
) -> DataFrame:
    """Build the 43-column subscriber table, with one row per SIM of each MSISDN with a contract.

    Each feed is scanned once and aggregated by subscriber or SIM before any join. An MSISDN that
    is missing from a source has nulls in that source's columns.
    """
    sites = sources.sites
    aggregates = run_concurrently(
        sites.sparkSession,
        lambda: build_customers(sources.contracts, sources.billing, as_of),
        lambda: summarise_http(sources.http),
        lambda: count_drops(
            sources.signalling, sites, rules.dedupe_sites, rules.hospital_only
        ),
        lambda: sim_coverage(sources.samples, sites, rules.dedupe_sites),
    )
    return assemble_persona(*aggregates)


def build_customers(contracts: DataFrame, billing: DataFrame, as_of: date) -> DataFrame:
    """Return the profile and spend columns for each MSISDN with a contract."""
    return build_profiles(contracts, as_of).join(
        build_spend_summary(billing), "msisdn", "left"
    )


def assemble_persona(
    customers: DataFrame, http: DataFrame, drops: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Join the aggregated sources into the subscriber table.

    The per-MSISDN inputs are already partitioned by the join key and need no further shuffle. Only
    the IMSI-MSISDN pairs can be skewed, for example by a gateway MSISDN or a blank IMSI, so they
    are materialised and checked for hot keys.
    """
    drop_counts, hot_keys = materialize_with_hot_keys(
        drops, "sim-numbers", "imsi", "msisdn"
    )
    customer_metrics = customers.join(http, "msisdn", "left")
    sim_metrics = _join_coverage(drop_counts, coverage, hot_keys["imsi"])
    persona = join_salted(
        sim_metrics, customer_metrics, "msisdn", hot_keys["msisdn"], "right"
    )
    return persona.select(
        *customer_metrics.columns, *sim_metrics.drop("msisdn").columns
    )


def join_drops_with_coverage(drops: DataFrame, coverage: DataFrame) -> DataFrame:
    """Left join the drop counts per IMSI-MSISDN pair with per-SIM coverage metrics."""
    drop_counts, hot_keys = materialize_with_hot_keys(drops, "sim-numbers", "imsi")
    return _join_coverage(drop_counts, coverage, hot_keys["imsi"])


def aggregate_by_msisdn(
    persona: DataFrame, *columns: str, **sim_aggs: Column
) -> DataFrame:
    """Aggregate the subscriber table to one row per non-null MSISDN.

    Args:
        columns: columns that are constant within an MSISDN.
        sim_aggs: aggregate expressions over an MSISDN's SIM rows, keyed by output column name.
    """
    return (
        persona.dropna(subset="msisdn")
        .groupBy("msisdn", *columns)
        .agg(*alias_columns(sim_aggs))
    )


def _join_coverage(
    drop_counts: DataFrame, coverage: DataFrame, hot_imsis: HotKeys
) -> DataFrame:
    return join_salted(
        drop_counts, coverage.withColumnRenamed("xdr_imsi", "imsi"), "imsi", hot_imsis
    )
