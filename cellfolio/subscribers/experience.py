"""Attribute network quality to subscribers, and subscriber revenue to cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage, sum_or_zero
from cellfolio.functions.text import is_not_blank
from cellfolio.network.kpi import compute_kpis_by_eci
from cellfolio.operators.joins import (
    join_lookup,
    join_salted,
    materialize_with_hot_keys,
)
from cellfolio.operators.ranking import get_mode_per_key
from cellfolio.operators.rows import union_by_name
from cellfolio.radio.signal import filter_valid_rsrp, signal_aggs
from cellfolio.signalling.drops import is_drop
from cellfolio.storage.workspace import materialise
from cellfolio.subscribers.billing import build_spend_summary
from cellfolio.traffic.records import has_successful_response


def compute_pooled_experience(signalling: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate drop counts and signal metrics per MSISDN across all of its SIMs.

    Each SIM is assigned to its most frequent MSISDN, so no sample is double-counted.
    """
    pair_counts = materialise(
        signalling.filter(is_not_blank("msisdn"))
        .groupBy("imsi", "msisdn")
        .agg(F.count("*").alias("count"), F.count_if(is_drop()).alias("drops")),
        "sim-numbers",
    )
    imsi_to_msisdn = get_mode_per_key(
        pair_counts.filter(is_not_blank("imsi")), "imsi", "msisdn"
    )
    signal_stats = (
        filter_valid_rsrp(samples)
        .groupBy(F.col("xdr_imsi").alias("imsi"))
        .agg(*signal_aggs())
    )
    sample_count = sum_or_zero("samples")
    return (
        union_by_name(
            imsi_to_msisdn.join(signal_stats, "imsi", "left"),
            pair_counts.select("msisdn", "drops"),
        )
        .groupBy("msisdn")
        .agg(
            F.count("imsi").alias("sims"),
            F.sum("drops").alias("drops"),
            sample_count.alias("samples"),
            F.try_divide(F.sum("rsrp_sum"), sample_count).alias("mean_rsrp"),
            percentage(F.sum("weak_samples"), sample_count).alias("weak_pct"),
        )
    )


def compute_main_cell_quality(http: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each MSISDN's most used cell, with that cell's 4G KPIs where available."""
    cell_usage = (
        http.filter(is_not_blank("msisdn") & is_not_blank("eci"))
        .groupBy("msisdn", "eci")
        .count()
    )
    main_cells = get_mode_per_key(cell_usage, "msisdn", "eci")
    main_cells = main_cells.toDF("msisdn", "eci", "cell_records", "all_records")
    cell_kpis = materialise(compute_kpis_by_eci(counters), "cell-indicators")
    return join_lookup(main_cells, cell_kpis, "eci").select(
        *main_cells.columns, *cell_kpis.drop("eci").columns
    )


def allocate_revenue_to_cells(http: DataFrame, billing: DataFrame) -> DataFrame:
    """Allocate each MSISDN's revenue evenly across its HTTP records and sum it per cell.

    ``failed_revenue`` is the share allocated to records without a successful response. MSISDNs
    with no records in any cell are grouped under a null ``eci``, so totals reconcile with billing.
    """
    cell_usage, hot_keys = materialize_with_hot_keys(
        http.filter(is_not_blank("msisdn") & is_not_blank("eci"))
        .groupBy("msisdn", "eci")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~has_successful_response()).alias("failures"),
        ),
        "number-cells",
        "msisdn",
    )
    record_counts = cell_usage.groupBy("msisdn").agg(
        F.sum("records").alias("all_records")
    )
    revenue_per_record = (
        build_spend_summary(billing)
        .filter(F.isnotnull("arpu_t"))
        .join(record_counts, "msisdn", "left")
        .select(
            "msisdn",
            (F.col("arpu_t") / F.coalesce("all_records", F.lit(1))).alias("each"),
        )
    )
    return (
        join_salted(
            cell_usage, revenue_per_record, "msisdn", hot_keys["msisdn"], "right"
        )
        .fillna({"records": 1, "failures": 0})
        .groupBy("eci")
        .agg(
            F.count("*").alias("subscribers"),
            F.sum(F.col("records") * F.col("each")).alias("revenue"),
            F.sum(F.col("failures") * F.col("each")).alias("failed_revenue"),
        )
    )
