"""Connected components and PageRank over an edge list with ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.operators.joins import (
    HotKeys,
    get_hot_key_threshold,
    find_hot_keys,
    join_salted,
)
from cellfolio.storage.workspace import materialise

_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``vertex`` with its ``component``, identified by a member vertex.

    The graph is contracted until no edges remain (randomised contraction; Boegeholz, Brand and
    Todor, 2020). In each iteration a vertex takes the label with the lowest hash among itself and
    its neighbours. The graph shrinks by a constant factor in expectation, so even a long chain
    needs only O(log n) iterations, and fully contracted components drop out.
    """
    label_history = []
    edges = _materialize_distinct_edges(edges)
    while edge_count := edges.count():
        # Use each seed twice so a high-degree vertex can propagate its label to all neighbours.
        labels = _compute_vertex_labels(edges, seed=len(label_history) // 2)
        may_be_skewed = edge_count >= get_hot_key_threshold(edges)
        hot_keys = (
            find_hot_keys(labels, "vertex", "degree") if may_be_skewed else HotKeys()
        )
        labels = labels.drop("degree")
        label_history.append((labels, hot_keys))
        for endpoint in ("source", "target"):
            edges = _relabel_vertices(edges, endpoint, labels, hot_keys)
        edges = _materialize_distinct_edges(edges)

    components = edges.toDF("vertex", "component")
    for labels, hot_keys in reversed(label_history):
        components = _relabel_vertices(labels, "component", components, hot_keys)
    return components


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Materialise the distinct undirected edges, excluding self-loops."""
    endpoints = ("source", "target")
    undirected = edges.filter(F.col("source") != F.col("target")).select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )
    return materialise(undirected.distinct(), "links")


def _compute_vertex_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("source", "target")
    ]
    return (
        edges.withColumn("lower", F.least(*hashed_endpoints))
        .withColumn("vertex", F.explode(F.array("source", "target")))
        .groupBy("vertex")
        .agg(F.min("lower")["name"].alias("component"), F.count("*").alias("degree"))
    )


def _relabel_vertices(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the vertices in ``column`` with their labels, leaving unlabelled ones unchanged."""
    joined = join_salted(df, labels.toDF(column, "_name"), column, hot_keys)
    return joined.withColumn(column, F.coalesce("_name", column)).select(df.columns)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex`` over a fixed number of iterations.

    Scores start uniform and are distributed over outgoing edges in proportion to their positive
    ``weight``. Dangling vertices (no outgoing edges) distribute theirs evenly to all vertices.
    ``edges`` is read several times, so it should be materialised.
    """
    endpoints = edges.select(F.col("source").alias("vertex"), "weight").unionByName(
        edges.select(F.col("target").alias("vertex"), F.lit(0).alias("weight"))
    )
    vertices = endpoints.groupBy("vertex").agg(F.sum("weight").alias("outflow"))
    vertex_count, dangling_count = vertices.agg(
        F.count("*"), F.count_if(F.col("outflow") == 0)
    ).first()
    scores = vertices.select(
        "vertex", F.try_divide(F.lit(1.0), F.lit(vertex_count)).alias("score")
    )
    if not vertex_count:
        return scores

    hot_keys = find_hot_keys(edges, "source")
    transitions = join_salted(
        edges, vertices.toDF("source", "outflow"), "source", hot_keys, "inner"
    ).select("source", "target", (F.col("weight") / F.col("outflow")).alias("share"))
    # Zero-weight self-loops keep vertices without incoming edges in every iteration.
    transitions = materialise(
        transitions.union(vertices.select("vertex", "vertex", F.lit(0.0))), "shares"
    )

    for iteration in range(1, iterations + 1):
        inflow = (
            join_salted(
                transitions, scores.toDF("source", "score"), "source", hot_keys, "inner"
            )
            .groupBy(F.col("target").alias("vertex"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        if dangling_count or iteration % _ITERATIONS_PER_PLAN == 0:
            inflow = materialise(inflow, "inflow")
        # Rank mass that was not propagated along an edge is redistributed uniformly.
        total_inflow = inflow.agg(F.sum("inflow")).first()[0] if dangling_count else 1.0
        score = damping * F.col("inflow") + (1 - damping * total_inflow) / vertex_count
        scores = inflow.select("vertex", score.alias("score"))
    return scores
