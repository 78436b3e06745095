"""A 4G cell scorecard that combines metrics from all sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage
from cellfolio.functions.text import is_not_blank, numeric
from cellfolio.network.kpi import compute_kpis_by_eci
from cellfolio.operators.rows import union_by_name
from cellfolio.radio.signal import weak_percentage
from cellfolio.signalling.drops import is_drop
from cellfolio.traffic.records import has_successful_response


def build_scorecard(
    counters: DataFrame,
    samples: DataFrame,
    signalling: DataFrame,
    http: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Compute connect rate, weak signal rate, drop count and HTTP success rate per active cell.

    The sources are unioned and aggregated once, so each task shuffles at most one row per cell.
    """
    observations = union_by_name(
        compute_kpis_by_eci(counters).select("eci", "wl_conn"),
        samples.select(
            F.col("s_cell_id").alias("eci"), numeric("s_rsrp").alias("rsrp")
        ),
        signalling.select(F.col("seci").alias("eci"), is_drop().alias("dropped")),
        http.select("eci", has_successful_response().alias("responded")),
        sites.select("eci", F.lit(True).alias("listing")),
    )
    return (
        observations.filter(is_not_blank("eci"))
        .groupBy("eci")
        .agg(
            (F.count("listing") < F.count("*")).alias("active"),
            (F.count("listing") > 0).alias("listed"),
            F.max("wl_conn").alias("wl_conn"),
            F.count("rsrp").alias("samples"),
            weak_percentage().alias("weak_pct"),
            F.count_if("dropped").alias("drops"),
            F.count("responded").alias("http_records"),
            percentage(F.count_if("responded"), F.count("responded")).alias(
                "response_pct"
            ),
        )
        .filter("active")
        .drop("active")
    )
