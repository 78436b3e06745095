"""HTTP quality and usage metrics per MSISDN.

Each metric group is computed in three steps: parse fields once per record, aggregate them into
additive totals, and derive the metrics from those totals. Any combination of groups needs one
scan and one shuffle, and stored totals can be updated incrementally with new records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import alias_columns, rounded_percentage
from cellfolio.functions.text import numeric
from cellfolio.traffic.categories import CATEGORIES, AppCategory
from cellfolio.traffic.records import (
    FIRST_ERROR_STATUS,
    LARGE_DOWNLOAD_BYTES,
    MESSAGING,
    PAYMENT,
)

# The twenty metrics, in the subscriber table's column order.
HTTP_COLUMNS = (
    "dl_rate_data",
    "p_http_re_succ",
    "p_http_dis_succ",
    "p_http_re_latency",
    "p_http_dis_latency",
    "c_http_re_succ",
    "c_http_dis_succ",
    "c_http_re_latency",
    "c_http_dis_latency",
    "p_tcp_succ",
    "p_tcp_latency",
    "c_tcp_succ",
    "c_tcp_latency",
    "low_rate",
    *CATEGORIES,
)


def _count_if(condition: Column) -> Column:
    """Count matching rows without ``F.count_if``, whose conditions share one codegen method.

    With this many conditions, that method exceeds the JVM's JIT size limit and runs interpreted.
    """
    return F.count(F.when(condition, True))


class MetricGroup(Protocol):
    """A group of related metrics. Input records must have the numeric application type ``app``."""

    def fields(self) -> dict[str, Column]:
        """Return the columns to parse from each record."""

    def totals(self) -> dict[str, Column]:
        """Return sum and count aggregations over the parsed fields."""

    def measures(self) -> dict[str, Column]:
        """Return the output metric columns, derived from the totals."""


@dataclass(frozen=True)
class Milestone:
    """A stage in the request lifecycle, defined by SQL predicates on the parsed fields.

    Attributes:
        attempted: predicate selecting the service's records that count as attempts.
        reached: predicate selecting the attempts that succeeded.
        waits: latency columns that sum to the time taken to reach this stage.
    """

    attempted: str
    reached: str
    waits: tuple[str, ...]


_HANDSHAKE_LATENCY_COLUMNS = ("tcp_synack_latency", "tcp_ack_latency")
MILESTONES = {
    "http_re": Milestone(
        attempted="true",
        reached="succeeded AND first_packet_latency_ms > 0",
        waits=(*_HANDSHAKE_LATENCY_COLUMNS, "first_req_delay", "first_packet_latency"),
    ),
    "http_dis": Milestone(
        attempted="true",
        reached="succeeded AND last_content_latency_ms > 0",
        waits=(*_HANDSHAKE_LATENCY_COLUMNS, "first_req_delay", "last_content_latency"),
    ),
    "tcp": Milestone(
        attempted="over_tcp", reached="connected", waits=_HANDSHAKE_LATENCY_COLUMNS
    ),
}


@dataclass(frozen=True)
class ServiceMetrics:
    """Per-service success rates and mean latencies for TCP connection, HTTP response and display.

    A null latency component counts as zero. A non-numeric one excludes the record's entire latency
    from the sum, but the record still counts in the denominator.

    Attributes:
        app_types: mapping from column prefix to application type.
    """

    app_types: Mapping[str, int] = field(
        default_factory=lambda: {"p": PAYMENT, "c": MESSAGING}
    )

    def fields(self) -> dict[str, Column]:
        parsed_fields = {
            "succeeded": numeric("http_status") < FIRST_ERROR_STATUS,
            "over_tcp": numeric("l4_protocal") == 0,
            "connected": numeric("tcp_conn_flag") == 0,
        }
        for latency_col in dict.fromkeys(
            column for milestone in MILESTONES.values() for column in milestone.waits
        ):
            parsed_fields[f"{latency_col}_ms"] = numeric(
                f"coalesce({latency_col}, '0')"
            )
        # Skip parsing for unmonitored services, which account for most records.
        is_monitored = F.col("app").isin(*self.app_types.values())
        return {
            name: F.when(is_monitored, value) for name, value in parsed_fields.items()
        }

    def totals(self) -> dict[str, Column]:
        totals = {}
        for prefix, app_type in self.app_types.items():
            for name, milestone in MILESTONES.items():
                is_attempt = f"app = {app_type:d} AND {milestone.attempted}"
                is_success = f"{is_attempt} AND {milestone.reached}"
                latency = " + ".join(
                    f"{latency_col}_ms" for latency_col in milestone.waits
                )
                totals[f"{prefix}_{name}_attempts"] = _count_if(F.expr(is_attempt))
                totals[f"{prefix}_{name}_successes"] = _count_if(F.expr(is_success))
                totals[f"{prefix}_{name}_ms"] = F.expr(
                    f"sum(if({is_success}, {latency}, 0))"
                )
        return totals

    def measures(self) -> dict[str, Column]:
        metrics = {}
        for base_name in (
            f"{prefix}_{name}" for prefix in self.app_types for name in MILESTONES
        ):
            successes_col = f"{base_name}_successes"
            metrics[f"{base_name}_succ"] = F.round(
                F.try_divide(successes_col, f"{base_name}_attempts") * 100, 2
            )
            metrics[f"{base_name}_latency"] = F.round(
                F.try_divide(f"{base_name}_ms", successes_col), 2
            )
        return metrics


@dataclass(frozen=True)
class DownloadMetrics:
    """Throughput of large downloads in bytes per millisecond, and the percentage that were slow.

    Both are 0, not null, for an MSISDN with no large downloads.
    """

    large_bytes: int = LARGE_DOWNLOAD_BYTES
    slow_bytes_per_second: int = 500_000

    def fields(self) -> dict[str, Column]:
        size_bytes = numeric("data_dl")
        return {
            "download_bytes": size_bytes,
            "download_ms": F.when(
                size_bytes >= self.large_bytes, numeric("last_content_latency")
            ),
        }

    def totals(self) -> dict[str, Column]:
        size_bytes = F.col("download_bytes")
        duration_ms = F.col("download_ms")
        is_large = duration_ms > 0
        bytes_per_second = F.round(F.try_divide(size_bytes, duration_ms / 1000), 2)
        return {
            "large_downloads": _count_if(is_large),
            "slow_downloads": _count_if(
                is_large & (bytes_per_second < self.slow_bytes_per_second)
            ),
            "large_bytes": F.sum(F.when(is_large, size_bytes)),
            "large_ms": F.sum(F.when(is_large, duration_ms)),
        }

    def measures(self) -> dict[str, Column]:
        throughput = F.round(F.try_divide("large_bytes", "large_ms"), 2)
        slow_pct = rounded_percentage(
            F.try_divide("slow_downloads", "large_downloads"), 4
        )
        return {
            "dl_rate_data": F.zeroifnull(throughput),
            "low_rate": F.zeroifnull(slow_pct),
        }


@dataclass(frozen=True)
class UsageMetrics:
    """The number of records in each usage category."""

    categories: Mapping[str, AppCategory] = field(default_factory=lambda: CATEGORIES)

    def fields(self) -> dict[str, Column]:
        return {}

    def totals(self) -> dict[str, Column]:
        return {
            name: _count_if(F.expr(rule.condition))
            for name, rule in self.categories.items()
        }

    def measures(self) -> dict[str, Column]:
        return {name: F.col(name) for name in self.categories}


ALL_METRIC_GROUPS = (DownloadMetrics(), ServiceMetrics(), UsageMetrics())


def aggregate_http_totals(
    http: DataFrame,
    families: Sequence[MetricGroup] = ALL_METRIC_GROUPS,
    key: str = "msisdn",
) -> DataFrame:
    """Aggregate the metric groups' totals by key. Null and each blank value stay separate keys."""
    records = http.withColumn("app", numeric("app_type"))
    for group in families:
        records = records.withColumns(group.fields())
    return records.groupBy(key).agg(
        *(total for group in families for total in alias_columns(group.totals()))
    )


def compute_http_metrics(
    totals: DataFrame,
    families: Sequence[MetricGroup] = ALL_METRIC_GROUPS,
    key: str = "msisdn",
) -> DataFrame:
    """Derive metrics from :func:`aggregate_http_totals` output, with standard columns first."""
    metrics = {
        name: value for group in families for name, value in group.measures().items()
    }
    standard_metrics = {name: metrics[name] for name in HTTP_COLUMNS if name in metrics}
    return totals.select(key, *alias_columns(standard_metrics | metrics))


def summarise_http(
    http: DataFrame,
    families: Sequence[MetricGroup] = ALL_METRIC_GROUPS,
    key: str = "msisdn",
) -> DataFrame:
    """Compute the given metric groups per MSISDN, or per another key such as the cell."""
    return compute_http_metrics(
        aggregate_http_totals(http, families, key), families, key
    )
