"""Numeric field profiling and counter validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import alias_columns
from cellfolio.functions.text import BLANK_MARKERS, MISSING_MARKER, null_if_any, numeric
from cellfolio.functions.times import parse_period_time
from cellfolio.network.kpi import LTE, TECHNOLOGIES
from cellfolio.operators.rows import (
    repeat_rows,
    union_by_name,
    with_columns_evaluated_once,
)
from cellfolio.sources.layouts import BILLING, HTTP, MEASUREMENTS
from cellfolio.storage.workspace import materialise

# String fields that the network reports and the subscriber table parse as numbers.
NUMERIC_FIELDS = {
    **{technology.layout.name: technology.counters for technology in TECHNOLOGIES},
    BILLING.name: ("arpu",),
    MEASUREMENTS.name: ("s_rsrp", "s_rsrq"),
    HTTP.name: (
        "app_type",
        "l4_protocal",
        "data_dl",
        "tcp_synack_latency",
        "tcp_ack_latency",
        "tcp_conn_flag",
        "first_req_delay",
        "first_packet_latency",
        "last_content_latency",
        "http_status",
    ),
}

# Each 4G numerator counts a subset of its denominator, so it cannot exceed it.
NUMERATOR_TO_DENOMINATOR = {
    "rrc_succ": "rrc_att",
    "erab_succ": "erab_att",
    "up": "up_all",
    "down": "down_all",
}


def audit_numeric_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each numeric field: null, missing-marker, valid and invalid counts, min and max."""
    audit_dfs = []
    for table, df in tables.items():
        fields = NUMERIC_FIELDS[table]
        parsed_df = df.withColumns(
            {f"{field}_value": numeric(field) for field in fields}
        )
        stats_df = parsed_df.agg(F.array(*map(_field_stats, fields)).alias("figures"))
        audit_dfs.append(
            stats_df.select(F.lit(table).alias("table_name"), F.inline("figures"))
        )
    return union_by_name(*audit_dfs)


def _field_stats(field: str) -> Column:
    value_col = f"{field}_value"
    non_null_count = F.count(field)
    numeric_count = F.count(value_col)
    non_marker_count = F.count(null_if_any(field, (*BLANK_MARKERS, MISSING_MARKER)))
    stats = {
        "column_name": F.lit(field),
        "null_count": F.count("*") - non_null_count,
        "marker_count": non_null_count - non_marker_count,
        "number_count": numeric_count,
        "junk_count": non_marker_count - numeric_count,
        "min_value": F.min(value_col),
        "max_value": F.max(value_col),
    }
    return F.struct(*alias_columns(stats))


def validate_lte_counters(counters_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split 4G counters into valid rows and rejected rows with a ``reason`` column.

    For otherwise valid duplicates, one row is kept and the rest are rejected as ``repeat``. Every
    input row ends up in exactly one of the two outputs.
    """
    parsed_cols = {f"{name}_value": numeric(name) for name in LTE.counters}
    rejection_rules = {
        "no_cell": " OR ".join(f"{name} IS NULL" for name in LTE.unit),
        "bad_time": "period IS NULL",
        "not_numeric": " OR ".join(f"{name} IS NULL" for name in parsed_cols),
        "negative": " OR ".join(f"{name} < 0" for name in parsed_cols),
        "overrun": " OR ".join(
            f"{num}_value > {denom}_value"
            for num, denom in NUMERATOR_TO_DENOMINATOR.items()
        ),
    }
    rejection_reason = F.coalesce(
        *(F.when(F.expr(rule), reason) for reason, rule in rejection_rules.items())
    )
    row_counts_df = counters_df.groupBy(counters_df.columns).agg(
        F.count("*").alias("copies")
    )
    validated_df = materialise(
        with_columns_evaluated_once(
            row_counts_df, period=parse_period_time("period_start"), **parsed_cols
        ).select(*row_counts_df.columns, rejection_reason.alias("reason")),
        "judged-counters",
    )

    is_valid = F.isnull("reason")
    rejected_df = validated_df.withColumn(
        "copies", F.col("copies") - is_valid.cast("int")
    )
    return (
        validated_df.filter(is_valid).select(counters_df.columns),
        repeat_rows(rejected_df.fillna({"reason": "repeat"}), "copies"),
    )
