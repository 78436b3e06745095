"""Approximate aggregations that use mergeable sketches to avoid shuffling the full dataset."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.traffic.records import response_latency_ms, service_name

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def build_sim_sketches(http: DataFrame) -> DataFrame:
    """Compute the record count and an HLL ``sketch`` of IMSIs per cell and collection day."""
    return (
        http.filter(is_not_blank("imsi") & is_not_blank("eci") & is_not_blank("ds"))
        .groupBy("eci", "ds")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("imsi", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_sims(grouped_sketches: GroupedData) -> DataFrame:
    """Sum record counts and estimate distinct SIMs per group, using only the stored sketches."""
    return grouped_sketches.agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sims"),
    )


def compute_latency_percentiles(http: DataFrame) -> DataFrame:
    """Estimate response latency percentiles per cell and service, and per service (null cell)."""
    responses = with_columns_evaluated_once(
        http.filter(is_not_blank("eci")), wait=response_latency_ms()
    )
    percentiles = F.percentile_approx(
        "wait", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        responses.filter(F.isnotnull("wait"))
        .select("eci", service_name(), "wait")
        .groupingSets([["eci", "service"], ["service"]], "eci", "service")
        .agg(
            F.count("*").alias("records"),
            *(
                F.get(percentiles, index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
