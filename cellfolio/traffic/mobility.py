"""SIM mobility: cell transitions, ping-pong handovers and cell PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage
from cellfolio.functions.text import is_not_blank
from cellfolio.functions.times import shift_timestamp
from cellfolio.operators.graphs import page_rank
from cellfolio.operators.timeline import with_previous_event
from cellfolio.storage.workspace import materialise
from cellfolio.traffic.records import filter_valid_start_time


def extract_cell_moves(http: DataFrame) -> DataFrame:
    """Return each cell change between a SIM's consecutive records, with the elapsed ``gap_ms``."""
    events = filter_valid_start_time(
        http.filter(is_not_blank("imsi") & is_not_blank("eci"))
    )
    return (
        with_previous_event(events.select("imsi", "time", "eci"), "imsi")
        .filter(F.col("previous.eci") != F.col("eci"))
        .select(
            "imsi",
            "time",
            F.col("previous.eci").alias("from_eci"),
            F.col("eci").alias("to_eci"),
            (F.unix_millis("time") - F.unix_millis("previous.time")).alias("gap_ms"),
        )
    )


def aggregate_transitions(http: DataFrame) -> DataFrame:
    """Compute move count, distinct SIMs and mean gap for each origin-destination cell pair."""
    return (
        extract_cell_moves(http)
        .groupBy("from_eci", "to_eci")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("imsi").alias("sims"),
            (F.avg("gap_ms") / 1000).alias("mean_gap_s"),
        )
    )


def detect_ping_pongs(
    http: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find cell pairs with ping-pong handovers, a sign that handover margins are too small.

    A ping-pong (bounce) is a move that reverses the SIM's previous move within ``max_gap``,
    inclusive. Each pair is ordered lexicographically and counts moves in both directions.
    """
    moves = materialise(
        extract_cell_moves(http).select("imsi", "time", "to_eci", "from_eci"), "moves"
    )
    is_reversal = F.col("previous.from_eci") == F.col("to_eci")
    is_ping_pong = is_reversal & (
        F.col("time") <= shift_timestamp("previous.time", max_gap)
    )
    cell_cols = ("from_eci", "to_eci")
    return (
        with_previous_event(moves, "imsi")
        .withColumn("bouncing_sim", F.when(is_ping_pong, F.col("imsi")))
        .groupBy(
            F.least(*cell_cols).alias("eci"), F.greatest(*cell_cols).alias("other_eci")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count("bouncing_sim").alias("bounces"),
            F.count_distinct("bouncing_sim").alias("bouncing_sims"),
        )
        .filter(F.col("bounces") > 0)
        .withColumn("bounce_pct", percentage("bounces", "moves"))
    )


def compute_cell_pagerank(
    http: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's PageRank in the transition graph and its inbound move count."""
    edges = materialise(
        extract_cell_moves(http)
        .groupBy("from_eci", "to_eci")
        .count()
        .toDF("source", "target", "weight"),
        "cell-links",
    )
    inbound_counts = edges.groupBy(F.col("target").alias("eci")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = page_rank(edges, iterations, damping).toDF("eci", "score")
    return scores.join(inbound_counts, "eci", "left").fillna({"moves_in": 0})
