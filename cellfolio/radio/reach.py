"""Comparison of each cell's observed serving area with its mast position in the site list."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_or_zero
from cellfolio.functions.geo import haversine_distance_m, to_ecef, position, from_ecef
from cellfolio.functions.text import is_not_blank
from cellfolio.network.sites import build_cell_master, get_listed_positions
from cellfolio.operators.joins import join_lookup
from cellfolio.operators.ranking import compute_exact_quantile
from cellfolio.radio.signal import filter_valid_positions
from cellfolio.storage.workspace import materialise


def compute_cell_reach(
    samples: DataFrame, sites: DataFrame, overshoot_distance_m: float = 1000.0
) -> DataFrame:
    """Compute the mean and exact 90th percentile sample distance per cell with a known mast.

    A cell overshoots if more than 10% of its samples are beyond ``overshoot_distance_m``. If it
    has multiple listed positions, the one with the smallest longitude, then latitude, is used.
    """
    masts = get_listed_positions(sites).groupBy("eci").agg(F.min("place").alias("mast"))
    sample_positions = filter_valid_positions(samples).select(
        F.col("s_cell_id").alias("eci"), "lon", "lat"
    )
    distance_m = haversine_distance_m(
        position(F.col("lon"), F.col("lat")), F.col("mast")
    )
    distance_counts = (
        join_lookup(sample_positions, masts, "eci", "inner")
        .groupBy("eci", distance_m.alias("metres"))
        .count()
    )

    count = F.col("count")
    totals = distance_counts.groupBy("eci").agg(
        F.sum(count).alias("samples"),
        (F.sum(F.col("metres") * count) / F.sum(count)).alias("mean_m"),
        sum_or_zero(F.when(F.col("metres") > overshoot_distance_m, count)).alias(
            "far_samples"
        ),
    )
    p90_distances = compute_exact_quantile(
        distance_counts, ["eci"], "metres", "count", Fraction(9, 10)
    )
    return totals.join(p90_distances, "eci").select(
        "eci",
        "samples",
        "mean_m",
        F.col("metres").alias("p90_m"),
        "far_samples",
        (F.col("far_samples") * 10 > F.col("samples")).alias("overshoots"),
    )


def validate_cell_positions(
    samples: DataFrame,
    sites: DataFrame,
    min_samples: int = 10,
    tolerance_m: float = 500.0,
) -> DataFrame:
    """Validate each cell's listed position against the centre of its samples.

    Only cells with at least ``min_samples`` geolocated samples are checked. The centre is the
    median of each ECEF coordinate, in whole metres, which makes it robust to position outliers.
    The verdict is ``unlisted``, ``unplaced`` (listed without a valid position), ``misplaced`` (the
    mast is more than ``tolerance_m`` from the centre) or ``ok``.
    """
    ecef_coords = F.array(*map(F.rint, to_ecef(position(F.col("lon"), F.col("lat")))))
    coord_counts = materialise(
        filter_valid_positions(samples.filter(is_not_blank("s_cell_id")))
        .select(
            F.col("s_cell_id").alias("eci"),
            F.posexplode(ecef_coords).alias("axis", "metres"),
        )
        .groupBy("eci", "axis", "metres")
        .count(),
        "sample-places",
    )
    medians = (
        F.max(F.when(F.col("axis") == axis, F.col("metres"))) for axis in range(3)
    )
    sample_counts = (
        coord_counts.filter(F.col("axis") == 0)
        .groupBy("eci")
        .agg(F.sum("count").alias("samples"))
    )
    centres = (
        compute_exact_quantile(
            coord_counts, ["eci", "axis"], "metres", "count", Fraction(1, 2)
        )
        .groupBy("eci")
        .agg(from_ecef(*medians).alias("centre"))
        .join(sample_counts.filter(F.col("samples") >= min_samples), "eci")
    )
    offset = haversine_distance_m(
        F.col("centre"), position(F.col("longitude"), F.col("latitude"))
    )
    verdict = (
        F.when(F.isnull("listings"), "unlisted")
        .when(F.isnull("longitude"), "unplaced")
        .when(offset > tolerance_m, "misplaced")
        .otherwise("ok")
    )
    return centres.join(build_cell_master(sites), "eci", "left").select(
        "eci", "samples", "centre.*", offset.alias("offset_m"), verdict.alias("verdict")
    )
