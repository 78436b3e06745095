"""Signal coverage metrics per SIM and by site attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import alias_columns, percentage, rounded_percentage
from cellfolio.functions.text import numeric
from cellfolio.network.sites import UNKNOWN, get_cell_labels, count_listings
from cellfolio.operators.joins import join_lookup
from cellfolio.radio.signal import (
    GOOD_RSRP_THRESHOLD,
    WEAK_RSRP_THRESHOLD,
    good_sample_count,
    filter_valid_rsrp,
    signal_aggs,
)

_SHARE_COLUMNS = {
    "s_rsrp1": "good",
    "s_rsrp2": "fair",
    "s_rsrp3": "weak",
    "indoor": "indoors",
}
_MEAN_COLUMNS = {"avg_rspr": "rsrp", "avg_rspq": "rsrq"}
COVERAGE_COLUMNS = ("s_rsrp1", "s_rsrp2", "s_rsrp3", "avg_rspr", "avg_rspq", "indoor")


def compute_coverage_totals(
    samples: DataFrame, sites: DataFrame, dedupe_sites: bool = False
) -> DataFrame:
    """Aggregate the per-SIM totals used by the coverage metrics. ``samples`` may be a stream.

    By default, each sample is weighted by its cell's number of site listings, matching the
    subscriber table's historical behaviour. Weighting gives that result without join fan-out.

    Args:
        dedupe_sites: count each sample once, and as indoor if any listing of its cell is indoor.
    """
    listing_counts = count_listings(sites).select(
        F.col("eci").alias("s_cell_id"), "listings", "indoor_listings"
    )
    weight = F.coalesce("listings", F.lit(1))
    indoor_weight = F.coalesce("indoor_listings", F.lit(0))
    if dedupe_sites:
        weight, indoor_weight = F.lit(1), F.least(indoor_weight, F.lit(1))

    readings = samples.select(
        "s_cell_id",
        "xdr_imsi",
        numeric("s_rsrp").alias("rsrp"),
        numeric("s_rsrq").alias("rsrq"),
    )
    rsrp, rsrq = F.col("rsrp"), F.col("rsrq")
    count_conditions = {
        "samples": F.lit(True),
        "good": rsrp >= GOOD_RSRP_THRESHOLD,
        "fair": (rsrp >= WEAK_RSRP_THRESHOLD) & (rsrp < GOOD_RSRP_THRESHOLD),
        "weak": rsrp < WEAK_RSRP_THRESHOLD,
        "rsrp_count": F.isnotnull(rsrp),
        "rsrq_count": F.isnotnull(rsrq),
    }
    aggs = {
        name: F.sum(F.when(condition, weight).otherwise(0))
        for name, condition in count_conditions.items()
    }
    aggs["indoors"] = F.sum(indoor_weight)
    aggs["rsrp_sum"] = F.sum(rsrp * weight)
    aggs["rsrq_sum"] = F.sum(rsrq * weight)
    return (
        join_lookup(readings, listing_counts, "s_cell_id")
        .groupBy("xdr_imsi")
        .agg(*alias_columns(aggs))
    )


def compute_coverage_metrics(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the six coverage columns from the output of :func:`compute_coverage_totals`.

    Any ``passthrough_cols`` precede the coverage columns. Percentages use all samples as the
    denominator, so a sample without a reading lowers all three signal band percentages.
    """
    metrics = {
        name: rounded_percentage(F.try_divide(count_col, "samples"), 2)
        for name, count_col in _SHARE_COLUMNS.items()
    }
    for name, reading_col in _MEAN_COLUMNS.items():
        metrics[name] = F.round(
            F.try_divide(f"{reading_col}_sum", f"{reading_col}_count"), 2
        )
    return totals.withColumns(metrics).select(
        "xdr_imsi", *passthrough_cols, *COVERAGE_COLUMNS
    )


def sim_coverage(
    samples: DataFrame, sites: DataFrame, dedupe_sites: bool = False
) -> DataFrame:
    """Return signal band percentages, mean RSRP and RSRQ, and indoor percentage per SIM."""
    return compute_coverage_metrics(
        compute_coverage_totals(samples, sites, dedupe_sites)
    )


def build_coverage_cube(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Build a cube of signal metrics by the serving cell's city, scenario and site type.

    A null dimension marks a subtotal. Samples are pre-aggregated by dimensions and SIM because
    the cube expands each input row into eight.
    """
    dimensions = ("city", "scenario", "sitetype")
    labels = get_cell_labels(sites, *dimensions).withColumnRenamed("eci", "s_cell_id")
    sim_totals = (
        join_lookup(
            filter_valid_rsrp(samples).select("s_cell_id", "sim", "rsrp"),
            labels,
            "s_cell_id",
        )
        .fillna(UNKNOWN, dimensions)
        .groupBy(*dimensions, "sim")
        .agg(*signal_aggs(), good_sample_count().alias("good_samples"))
    )
    sample_count = F.sum("samples")
    return sim_totals.cube(*dimensions).agg(
        sample_count.alias("samples"),
        F.count_distinct("sim").alias("sims"),
        percentage(F.sum("good_samples"), sample_count).alias("good_pct"),
        percentage(F.sum("weak_samples"), sample_count).alias("weak_pct"),
        (F.sum("rsrp_sum") / sample_count).alias("mean_rsrp"),
    )
