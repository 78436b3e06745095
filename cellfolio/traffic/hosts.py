"""Latency and request volume by HTTP host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank
from cellfolio.operators.ranking import get_top_n_per_group
from cellfolio.traffic.records import normalised_host, response_latency_ms, service_name


def find_slowest_hosts_per_service(
    http: DataFrame, top_n: int = 20, min_responses: int = 10
) -> DataFrame:
    """Return each service's ``top_n`` hosts by mean latency, among those with enough responses."""
    host_stats = (
        http.filter(is_not_blank("host"))
        .select(service_name(), normalised_host(), response_latency_ms().alias("wait"))
        .groupBy("service", "host")
        .agg(
            F.count("*").alias("records"),
            F.count("wait").alias("responded"),
            F.avg("wait").alias("mean_latency_ms"),
        )
        .filter(F.col("responded") >= min_responses)
    )
    return get_top_n_per_group(
        host_stats, ["service"], [F.desc("mean_latency_ms"), "host"], top_n
    ).select("service", "rank_no", "host", "records", "responded", "mean_latency_ms")


def find_heavy_hitter_hosts(http: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return hosts that receive at least ``min_share`` of all requests with a non-blank host.

    Counts are exact. Partial aggregation emits one row per host per task, and the total reuses the
    same shuffle. This takes one pass; a frequent-items sketch would need a second for the counts.
    """
    requests = http.filter(is_not_blank("host"))
    host_counts = requests.groupBy(normalised_host()).agg(F.count("*").alias("records"))
    total_requests = host_counts.agg(F.sum("records")).scalar()
    return host_counts.filter(F.col("records") / total_requests >= min_share)
