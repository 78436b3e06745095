"""Subscriber reports over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellfolio.radio.coverage import sim_coverage
from cellfolio.signalling.drops import count_drops
from cellfolio.sources import layouts
from cellfolio.sources.tables import read_table, read_tables
from cellfolio.storage.csv_files import write_csv
from cellfolio.storage.workspace import new_work_path
from cellfolio.subscribers import billing, churn, experience, satisfaction, segments
from cellfolio.subscribers.persona import (
    PersonaSources,
    SiteRules,
    build_persona,
    join_drops_with_coverage,
)
from cellfolio.subscribers.profile import build_profiles

# The default reference date for ages is fixed so that results are reproducible.
DEFAULT_AS_OF = date(2018, 5, 3)


def subscriber_profile(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each MSISDN's age, tariff flags and contract type from its latest contract."""
    return build_profiles(read_table(spark, tables_dir, layouts.CONTRACTS), as_of)


def billing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total revenue, spend class and billed services per MSISDN."""
    return billing.build_spend_summary(read_table(spark, tables_dir, layouts.BILLING))


def revenue_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each MSISDN's monthly revenue by network generation and month-over-month change."""
    return billing.compute_monthly_revenue(
        read_table(spark, tables_dir, layouts.BILLING)
    )


def customer_base_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report churn: joiners, switchers, leavers and lost revenue per tariff and export."""
    return churn.compute_base_movement(
        *read_tables(spark, tables_dir, layouts.CONTRACTS, layouts.BILLING)
    )


def signalling_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the drop count and the SIM's radio coverage for each IMSI-MSISDN pair."""
    signalling, samples, sites = read_tables(
        spark, tables_dir, layouts.SIGNALLING, layouts.MEASUREMENTS, layouts.SITES
    )
    return join_drops_with_coverage(
        count_drops(signalling, sites), sim_coverage(samples, sites)
    )


def persona_table(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the 43-column subscriber table from previously ingested sources."""
    return build_persona(PersonaSources.from_tables(spark, tables_dir), as_of)


def persona_corrected(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the subscriber table with deduplicated sites and only hospital drops as emergencies."""
    rules = SiteRules(dedupe_sites=True, hospital_only=True)
    return build_persona(PersonaSources.from_tables(spark, tables_dir), as_of, rules)


def network_experience_per_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return drop counts and signal metrics per MSISDN, aggregated across all of its SIMs."""
    return experience.compute_pooled_experience(
        *read_tables(spark, tables_dir, layouts.SIGNALLING, layouts.MEASUREMENTS)
    )


def subscriber_main_cell_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 4G KPIs of each MSISDN's most used cell."""
    return experience.compute_main_cell_quality(
        *read_tables(spark, tables_dir, layouts.HTTP, layouts.LTE_COUNTERS)
    )


def cell_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return revenue allocated to each cell and its failed requests, to prioritise investment."""
    return experience.allocate_revenue_to_cells(
        *read_tables(spark, tables_dir, layouts.HTTP, layouts.BILLING)
    )


def persona_segments(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise revenue and network experience by age band, gender and spend class."""
    return segments.build_segment_summary(persona_table(spark, tables_dir, as_of))


def care_list(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a customer care CSV of subscribers in the top revenue quintile with network issues."""
    at_risk_subscribers = segments.find_high_value_at_risk(
        persona_table(spark, tables_dir)
    )
    return write_csv(at_risk_subscribers, output or new_work_path(spark, "care-list"))


def recommend_score_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Net Promoter Score by customer segment and by whether drops occurred."""
    answers = read_table(spark, tables_dir, layouts.ANSWERS)
    return satisfaction.compute_net_promoter_scores(
        persona_table(spark, tables_dir), answers
    )


def survey_invitation_sample(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a seeded 10% survey sample of subscribers, stratified by star rating and gender."""
    return satisfaction.sample_survey_invitees(
        read_table(spark, tables_dir, layouts.CONTRACTS), seed=seed
    )
