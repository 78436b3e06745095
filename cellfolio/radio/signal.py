"""Signal bands, RSRP aggregates and validity filters for measurement samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage
from cellfolio.functions.geo import is_valid_position
from cellfolio.functions.text import blank_to_null, numeric
from cellfolio.operators.rows import with_columns_evaluated_once

# RSRP thresholds in dBm: good at or above the first, weak below the second, fair in between.
GOOD_RSRP_THRESHOLD = -105
WEAK_RSRP_THRESHOLD = -115


def signal_band(rsrp: Column) -> Column:
    """Classify RSRP as ``good``, ``fair`` or ``weak``, or ``unknown`` if null."""
    return (
        F.when(rsrp >= GOOD_RSRP_THRESHOLD, "good")
        .when(rsrp >= WEAK_RSRP_THRESHOLD, "fair")
        .when(rsrp < WEAK_RSRP_THRESHOLD, "weak")
        .otherwise("unknown")
    )


def weak_sample_count() -> Column:
    """Return an aggregate expression that counts weak ``rsrp`` values."""
    return F.count_if(F.col("rsrp") < WEAK_RSRP_THRESHOLD)


def good_sample_count() -> Column:
    """Return an aggregate expression that counts good ``rsrp`` values."""
    return F.count_if(F.col("rsrp") >= GOOD_RSRP_THRESHOLD)


def weak_percentage() -> Column:
    """Return an aggregate expression for the percentage of ``rsrp`` values that are weak."""
    return percentage(weak_sample_count(), F.count("rsrp"))


def signal_aggs() -> list[Column]:
    """Return additive aggregates of ``rsrp``: count, weak count and sum."""
    return [
        F.count("rsrp").alias("samples"),
        weak_sample_count().alias("weak_samples"),
        F.sum("rsrp").alias("rsrp_sum"),
    ]


def filter_valid_rsrp(samples: DataFrame) -> DataFrame:
    """Filter to samples with a numeric RSRP, adding ``rsrp`` and ``sim`` (null if blank)."""
    parsed = with_columns_evaluated_once(samples, rsrp=numeric("s_rsrp"))
    return parsed.filter(F.isnotnull("rsrp")).withColumn(
        "sim", blank_to_null("xdr_imsi")
    )


def filter_valid_positions(samples: DataFrame) -> DataFrame:
    """Filter to samples with a valid position, adding numeric ``lon`` and ``lat`` columns."""
    parsed = with_columns_evaluated_once(
        samples, lon=numeric("longitude"), lat=numeric("latitude")
    )
    return parsed.filter(is_valid_position(F.col("lon"), F.col("lat")))
