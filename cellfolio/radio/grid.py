"""Coverage analysis on a grid of 0.001-degree squares (about 100 metres wide)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage, sum_or_zero, sum_columns
from cellfolio.functions.geo import position
from cellfolio.functions.text import blank_to_null, exact_decimal
from cellfolio.network.sites import get_listed_positions
from cellfolio.operators.graphs import connected_components
from cellfolio.operators.joins import join_salted, materialize_with_hot_keys
from cellfolio.operators.rows import with_columns_evaluated_once
from cellfolio.operators.spatial import join_within_radius
from cellfolio.radio.signal import (
    GOOD_RSRP_THRESHOLD,
    filter_valid_positions,
    filter_valid_rsrp,
    signal_aggs,
)
from cellfolio.storage.workspace import materialise

SQUARES_PER_DEGREE = 1000
MIN_SAMPLES = 3

SQUARE_KEY = ("grid_x", "grid_y")
# Square IDs are column-major with a padded stride, so neighbours are at fixed offsets.
_GRID_X_STRIDE = 1_000_000
_FORWARD_NEIGHBOUR_OFFSETS = [1, _GRID_X_STRIDE - 1, _GRID_X_STRIDE, _GRID_X_STRIDE + 1]


def assign_grid_squares(samples: DataFrame) -> DataFrame:
    """Filter to samples with a valid RSRP and position, and add their grid coordinates.

    Binning uses exact decimals: in floating point, 128.003 * 1000 is slightly less than 128003.
    """
    grid_x, grid_y = (
        F.floor(exact_decimal(coord_col, 33, 30) * SQUARES_PER_DEGREE).cast("int")
        for coord_col in ("longitude", "latitude")
    )
    return with_columns_evaluated_once(
        filter_valid_positions(filter_valid_rsrp(samples)), grid_x=grid_x, grid_y=grid_y
    )


def square_centre() -> Column:
    """Return the centre position of the row's grid square."""
    return position(*((F.col(axis) + 0.5) / SQUARES_PER_DEGREE for axis in SQUARE_KEY))


def build_signal_map(samples: DataFrame) -> DataFrame:
    """Return sample and SIM counts, mean RSRP, weak percentage and most frequent cell per square.

    Only squares with samples appear. Grouping sets pre-aggregate by (square, SIM) and (square,
    cell) in one pass, which reduces skew by spreading a dense square across many tasks.
    """
    partial_totals = (
        assign_grid_squares(samples)
        .withColumn("cell", blank_to_null("s_cell_id"))
        .groupingSets(
            [[*SQUARE_KEY, "sim"], [*SQUARE_KEY, "cell"]], *SQUARE_KEY, "sim", "cell"
        )
        .agg(*signal_aggs(), (F.grouping("cell") == 0).alias("per_cell"))
    )
    sample_count, weak_count, rsrp_sum = (
        F.sum(F.when(F.col("per_cell"), F.col(name)))
        for name in ("samples", "weak_samples", "rsrp_sum")
    )
    dominant_cell = F.min(
        F.when(F.isnotnull("cell"), F.struct(F.negate("samples"), "cell"))
    )
    return partial_totals.groupBy(*SQUARE_KEY).agg(
        sample_count.alias("samples"),
        F.count("sim").alias("sims"),
        (rsrp_sum / sample_count).alias("mean_rsrp"),
        percentage(weak_count, sample_count).alias("weak_pct"),
        dominant_cell["cell"].alias("main_cell"),
    )


def find_weak_squares(samples: DataFrame) -> DataFrame:
    """Return squares with at least ``MIN_SAMPLES`` samples and mean RSRP below the good band."""
    return _filter_weak_squares(
        assign_grid_squares(samples).groupBy(*SQUARE_KEY).agg(*signal_aggs())
    )


def find_weak_regions(samples: DataFrame) -> DataFrame:
    """Find coverage holes: connected components of weak squares sharing an edge or corner.

    Each region is identified by its lowest-ID square. Samples are read once and materialised per
    (square, SIM), because distinct SIM counts are not additive across squares.
    """
    square_sim_totals, hot_keys = materialize_with_hot_keys(
        assign_grid_squares(samples)
        .groupBy(_encode_square_id(), *SQUARE_KEY, "sim")
        .agg(*signal_aggs()),
        "square-sims",
        "square",
    )
    square_totals = square_sim_totals.groupBy("square").agg(
        *sum_columns("samples", "rsrp_sum")
    )
    weak_squares = materialise(
        _filter_weak_squares(square_totals).select("square"), "weak-squares"
    )
    edges = (
        weak_squares.select(
            "square", F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step")
        )
        .select(
            F.col("square").alias("source"),
            (F.col("square") + F.col("step")).alias("target"),
        )
        .join(weak_squares.toDF("target"), "target", "left_semi")
    )
    components = connected_components(edges).toDF("square", "region")
    regions = weak_squares.join(components, "square", "left").select(
        "square", F.coalesce("region", "square").alias("region")
    )
    return (
        join_salted(square_sim_totals, regions, "square", hot_keys["square"], "inner")
        .groupBy("region")
        .agg(
            *(F.min_by(axis, "square").alias(axis) for axis in SQUARE_KEY),
            F.count_distinct("square").alias("squares"),
            F.sum("samples").alias("samples"),
            F.count_distinct("sim").alias("sims"),
            (F.sum("rsrp_sum") / F.sum("samples")).alias("mean_rsrp"),
        )
        .drop("region")
    )


def find_nearest_cells(
    samples: DataFrame, sites: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """For each weak square, count the listed cells within ``radius_m`` and find the nearest."""
    weak_squares = find_weak_squares(samples).select(
        *SQUARE_KEY, "mean_rsrp", square_centre().alias("point")
    )
    nearest = F.min(F.struct("distance_m", "first_eci"))
    return (
        join_within_radius(weak_squares, _group_cells_by_position(sites), radius_m)
        .groupBy(*SQUARE_KEY, "mean_rsrp")
        .agg(
            nearest["first_eci"].alias("nearest_eci"),
            nearest["distance_m"].alias("distance_m"),
            (sum_or_zero("fixed_cells") + F.count_distinct("moved_eci")).alias(
                "cells_in_reach"
            ),
        )
    )


def _filter_weak_squares(totals: DataFrame) -> DataFrame:
    means = totals.withColumn("mean_rsrp", F.col("rsrp_sum") / F.col("samples"))
    return means.filter(
        (F.col("samples") >= MIN_SAMPLES) & (F.col("mean_rsrp") < GOOD_RSRP_THRESHOLD)
    )


def _group_cells_by_position(sites: DataFrame) -> DataFrame:
    """Group co-located cells into one row, so their distance to a square is computed once.

    A cell listed at multiple positions keeps separate rows so that it is not double-counted.
    """
    listings = get_listed_positions(sites)
    moved_flags = listings.groupBy("eci").agg(
        (F.min("place") != F.max("place")).alias("moved")
    )
    return (
        listings.join(moved_flags, "eci")
        .groupBy("place", F.when(F.col("moved"), F.col("eci")).alias("moved_eci"))
        .agg(
            F.min("eci").alias("first_eci"),
            F.count_distinct(F.when(~F.col("moved"), F.col("eci"))).alias(
                "fixed_cells"
            ),
        )
    )


def _encode_square_id() -> Column:
    return (F.col("grid_x").cast("long") * _GRID_X_STRIDE + F.col("grid_y")).alias(
        "square"
    )
