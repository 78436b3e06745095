"""Correlation of drops with handset models and preceding subscriber activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import alias_columns, percentage, sum_columns
from cellfolio.functions.text import is_not_blank
from cellfolio.operators.rows import union_by_name, with_columns_evaluated_once
from cellfolio.operators.timeline import join_as_of
from cellfolio.signalling.drops import is_drop, is_release, get_sim_drops
from cellfolio.traffic.records import has_successful_response, filter_valid_start_time

# An IMEI has 15 digits; the first 8 (the TAC) identify the model. All zeros means unknown.
_IMEI_TAC_PATTERN = r"\A(?!0{15})\d{8}(?=\d{7}\z)"


def compute_quality_by_handset_model(
    signalling: DataFrame, http: DataFrame
) -> DataFrame:
    """Compute the drop rate (as a share of releases) and HTTP success rate per handset model."""
    count_aggs = {
        "releases": F.count_if("released"),
        "drops": F.count_if("dropped"),
        "http_records": F.count("responded"),
        "responses": F.count_if("responded"),
    }
    handset_totals = (
        union_by_name(
            signalling.select(
                "imei", is_release().alias("released"), is_drop().alias("dropped")
            ),
            http.select("imei", has_successful_response().alias("responded")),
        )
        .groupBy("imei")
        .agg(*alias_columns(count_aggs))
    )
    return (
        with_columns_evaluated_once(
            handset_totals, model_code=F.regexp_substr("imei", F.lit(_IMEI_TAC_PATTERN))
        )
        .filter(F.isnotnull("model_code"))
        .groupBy("model_code")
        .agg(F.count("*").alias("handsets"), *sum_columns(*count_aggs))
        .select(
            "model_code",
            "handsets",
            "releases",
            "drops",
            percentage("drops", "releases").alias("drop_pct"),
            "http_records",
            percentage("responses", "http_records").alias("response_pct"),
        )
    )


def activity_before_drops(
    signalling: DataFrame, http: DataFrame, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """As-of join each distinct drop to its SIM's latest HTTP request in the ``within`` lookback."""
    detail_cols = ("app_type", "host")
    requests = filter_valid_start_time(http.filter(is_not_blank("imsi"))).select(
        "imsi", "time", *detail_cols
    )
    return join_as_of(
        get_sim_drops(signalling), requests, "imsi", within, detail_cols
    ).select(
        "imsi",
        F.col("time").alias("drop_time"),
        F.col("latest.time").alias("last_start"),
        *(f"latest.{name}" for name in detail_cols),
    )
