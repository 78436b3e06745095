"""Reconcile cells and MSISDNs across sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import blank_to_null, is_not_blank
from cellfolio.functions.times import to_epoch_hour
from cellfolio.network.kpi import parse_counter_periods, with_eci
from cellfolio.operators.joins import join_lookup
from cellfolio.operators.rows import union_by_name
from cellfolio.traffic.records import filter_valid_start_time


def find_unlisted_cells(
    measurements_df: DataFrame,
    signalling_df: DataFrame,
    http_df: DataFrame,
    sites_df: DataFrame,
) -> DataFrame:
    """Return record and SIM counts for probe-reported cells that are missing from the site list."""
    feeds = {
        "mr_records": measurements_df.select("s_cell_id", "xdr_imsi").toDF(
            "eci", "imsi"
        ),
        "mme_records": signalling_df.select("seci", "imsi").toDF("eci", "imsi"),
        "http_records": http_df.select("eci", "imsi"),
    }
    records_df = _union_with_source_tag(feeds).filter(is_not_blank("eci"))
    return (
        join_lookup(records_df, sites_df.select("eci").distinct(), "eci", "left_anti")
        .groupBy("eci")
        .agg(
            *_counts_by_source(feeds),
            F.count_distinct(blank_to_null("imsi")).alias("sims")
        )
    )


def find_unreported_hours(counters_df: DataFrame, http_df: DataFrame) -> DataFrame:
    """Return cells with HTTP traffic in clock hours for which they reported no counters.

    The 4G KPIs do not cover those hours (``blind_hours``) or their records (``blind_records``).
    """
    sources = {
        "reports": with_eci(parse_counter_periods(counters_df)).select(
            "eci", "hour_no"
        ),
        "records": filter_valid_start_time(http_df.filter(is_not_blank("eci"))).select(
            "eci", to_epoch_hour("time").alias("hour_no")
        ),
    }
    is_unreported = F.col("reports") == 0
    return (
        _union_with_source_tag(sources)
        .groupBy("eci", "hour_no")
        .agg(*_counts_by_source(sources))
        .filter(F.col("records") > 0)
        .groupBy("eci")
        .agg(
            F.count("*").alias("traffic_hours"),
            F.count_if(is_unreported).alias("blind_hours"),
            F.sum(F.when(is_unreported, F.col("records"))).alias("blind_records"),
        )
        .filter(F.col("blind_hours") > 0)
    )


def reconcile_msisdns(
    contracts_df: DataFrame,
    billing_df: DataFrame,
    http_df: DataFrame,
    signalling_df: DataFrame,
) -> DataFrame:
    """Return each MSISDN's row count per source and its expected row count in the subscriber table.

    The subscriber table drops MSISDNs without a contract and repeats an MSISDN per distinct IMSI.
    """
    sources = {
        "profile_rows": contracts_df.select("msisdn"),
        "billing_rows": billing_df.select("msisdn"),
        "http_records": http_df.select("msisdn"),
        # Wrap the IMSI in a struct so the distinct count includes null.
        "mme_records": signalling_df.select("msisdn", F.struct("imsi").alias("sim")),
    }
    persona_row_count = F.when(
        F.col("profile_rows") > 0, F.greatest("sims", F.lit(1))
    ).otherwise(0)
    return (
        _union_with_source_tag(sources)
        .filter(is_not_blank("msisdn"))
        .groupBy("msisdn")
        .agg(*_counts_by_source(sources), F.count_distinct("sim").alias("sims"))
        .withColumn("persona_rows", persona_row_count)
        .drop("sims")
    )


def _union_with_source_tag(sources: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("source", F.lit(tag)) for tag, df in enumerate(sources.values())
    )
    return union_by_name(*tagged_dfs)


def _counts_by_source(sources: Mapping[str, DataFrame]) -> list[Column]:
    return [
        F.count_if(F.col("source") == tag).alias(name)
        for tag, name in enumerate(sources)
    ]
