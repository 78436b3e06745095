"""Greedy maximum coverage: repeatedly select the site covering the most uncovered weak samples.

Sites are selected in batches. Marginal gains never increase, so a candidate that ranks first for
all of its weak squares will be selected with its current gain, regardless of other selections.
Each iteration selects all such candidates, and sorting by gain restores the greedy order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.operators.ranking import with_row_numbers
from cellfolio.operators.rows import union_by_name
from cellfolio.operators.spatial import join_within_radius
from cellfolio.radio.grid import (
    SQUARE_KEY,
    SQUARES_PER_DEGREE,
    assign_grid_squares,
    square_centre,
)
from cellfolio.radio.signal import weak_sample_count
from cellfolio.storage.workspace import materialise

_Y_BITS = 32
_MIN_Y = -(1 << (_Y_BITS - 1))


def plan_sites(
    samples: DataFrame, radius_m: float = 500.0, min_gain: int = 10
) -> DataFrame:
    """Return the selected squares with their ``rank_no`` and ``gain`` (newly covered weak samples).

    Every square with a sample is a candidate; ties go to the smallest ``grid_x``, then ``grid_y``.
    """
    squares = (
        assign_grid_squares(samples)
        .groupBy(*SQUARE_KEY)
        .agg(weak_sample_count().alias("weak"))
    )
    squares = materialise(squares, "squares")
    weak_squares = squares.filter(F.col("weak") > 0)
    candidates = squares.select(
        _encode_square_id().alias("site"), square_centre().alias("place")
    )
    coverage_pairs = join_within_radius(
        weak_squares.select(
            _encode_square_id().alias("square"), "weak", square_centre().alias("point")
        ),
        # Force a sort-merge join. Spark would broadcast the candidates based on their on-disk size
        # (a few bytes each), but the join expands each to eight wide rows, too large for one node.
        candidates.hint("merge"),
        radius_m,
    ).select("square", "weak", "site")

    selected_batches = []
    while True:
        ranked = materialise(
            _rank_candidate_sites(coverage_pairs, min_gain), "site-contest"
        )
        selected_batches.append(ranked.filter("taken").select("site", "gain"))
        if ranked.isEmpty():
            break
        uncovered = ranked.filter("NOT taken")
        coverage_pairs = uncovered.select(
            "square", "weak", F.explode("rivals").alias("site")
        )

    sites = materialise(
        union_by_name(*selected_batches)
        .distinct()
        .select(*_decode_square_id("site"), "gain"),
        "sites",
    )
    sort_bucket = F.struct(
        F.negate("gain"), F.floor(F.col("grid_x") / SQUARES_PER_DEGREE)
    )
    rank_no = F.col("first_place").cast("int").alias("rank_no")
    return with_row_numbers(sites, [], SQUARE_KEY, sort_bucket).select(
        *SQUARE_KEY, rank_no, "gain"
    )


def _rank_candidate_sites(coverage_pairs: DataFrame, min_gain: int) -> DataFrame:
    """Return each weak square's candidates (``rivals``) and the best one's ``site`` and ``gain``.

    A square is ``taken`` if its best site ranks first for every square that site covers. Window
    partitions and lists are bounded by the squares within one radius, regardless of sample count.
    """
    site_weak_total = F.sum("weak").over(Window.partitionBy("site"))
    best_candidate = F.min(F.struct(F.negate("gain"), "site"))
    return (
        coverage_pairs.withColumn("gain", site_weak_total)
        .filter(F.col("gain") >= min_gain)
        .groupBy("square", "weak")
        .agg(
            F.collect_list("site").alias("rivals"),
            best_candidate["site"].alias("site"),
            F.max("gain").alias("gain"),
        )
        .withColumn("taken", site_weak_total == F.col("gain"))
    )


def _encode_square_id() -> Column:
    """Pack ``(grid_x, grid_y)`` into a long that preserves their order and sorts much faster."""
    return F.shiftleft(F.col("grid_x").cast("long"), _Y_BITS) + F.col("grid_y") - _MIN_Y


def _decode_square_id(id_col: str) -> list[Column]:
    coords = F.shiftright(id_col, _Y_BITS), F.pmod(id_col, F.lit(1 << _Y_BITS)) + _MIN_Y
    return [coord.cast("int").alias(name) for coord, name in zip(coords, SQUARE_KEY)]
