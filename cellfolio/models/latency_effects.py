"""Estimate cell and host effects on response latency, each controlling for the other.

Log latency is modelled as the global mean plus a cell effect plus a host effect, and fitted by
ridge regression. The normal equations need only aggregates per cell-host pair. With one unknown
per cell and host, they are solved on the cluster by the conjugate gradient method, using the
variant that needs one join and one aggregation per iteration (Chronopoulos and Gear, 1989).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import sum_columns
from cellfolio.functions.text import is_not_blank
from cellfolio.operators.joins import HotKeys, join_salted, materialize_with_hot_keys
from cellfolio.operators.rows import (
    sum_by_key,
    union_by_name,
    with_columns_evaluated_once,
)
from cellfolio.storage.workspace import materialise
from cellfolio.traffic.records import normalised_host, response_latency_ms


def estimate_latency_factors(
    http: DataFrame, penalty: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return the record count and the raw and adjusted latency multipliers per cell and host.

    Args:
        penalty: ridge penalty; shrinks each effect towards zero like that many average responses.
        tolerance: upper bound on the relative error of the adjusted multiplier, ``factor``.
    """
    latencies = with_columns_evaluated_once(
        http.filter(is_not_blank("eci") & is_not_blank("host")),
        wait=response_latency_ms(),
    )
    cell, host = (
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"))
        for kind, column in (("cell", "eci"), ("host", "host"))
    )
    edge_structs = (
        F.struct(src.alias("node"), dst.alias("other"))
        for src, dst in ((cell, host), (host, cell))
    )
    edges, hot_keys = materialize_with_hot_keys(
        latencies.filter(F.col("wait") < float("inf"))
        .groupBy("eci", normalised_host())
        .agg(F.count("*").alias("records"), F.sum(F.log("wait")).alias("logs"))
        .select(F.inline(F.array(*edge_structs)), "records", "logs"),
        "cell-hosts",
        "node",
    )
    mean_log_latency = (
        edges.agg(F.try_divide(F.sum("logs"), F.sum("records"))).first()[0] or 0.0
    )
    centred_log_sum = F.col("logs") - mean_log_latency * F.col("records")
    nodes = (
        edges.groupBy("node")
        .agg(*sum_columns("records", "logs"))
        .withColumn("residual", centred_log_sum)
    )
    return _solve_effects(nodes, edges, hot_keys["node"], penalty, tolerance).select(
        "node.*",
        "records",
        F.exp(centred_log_sum / F.col("records")).alias("raw_factor"),
        F.exp("effect").alias("factor"),
    )


def _solve_effects(
    nodes: DataFrame,
    edges: DataFrame,
    hot_keys: HotKeys,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for each node's ``effect``, given its initial ``residual`` with all effects at zero.

    The system is diagonally dominant by a margin of ``penalty`` in every row, so the error in any
    effect is bounded by the largest absolute residual divided by the penalty.
    """
    residual = F.col("residual")
    preconditioned = residual / (F.col("records") + penalty)
    matvec = residual + F.col("received")
    nodes = nodes.withColumns(
        dict.fromkeys(["effect", "direction", "response"], F.lit(0.0))
    )
    prev_norm_sq = alpha = float("inf")
    while True:
        joined_edges = join_salted(
            edges,
            nodes.select("node", preconditioned.alias("sent")),
            "node",
            hot_keys,
            "inner",
        )
        messages = joined_edges.selectExpr(
            "other AS node", "records * sent AS received"
        )
        nodes = materialise(
            sum_by_key(union_by_name(nodes.drop("received"), messages), "node"),
            "effects",
        )
        max_residual, norm_sq, curvature = nodes.agg(
            F.max(F.abs(residual)),
            F.sum(residual * preconditioned),
            F.sum(matvec * preconditioned),
        ).first()
        if (max_residual or 0.0) <= penalty * tolerance:
            return nodes
        beta = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        nodes = nodes.withColumns(
            {
                "direction": preconditioned + beta * F.col("direction"),
                "response": matvec + beta * F.col("response"),
            }
        ).withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual - alpha * F.col("response"),
            }
        )
