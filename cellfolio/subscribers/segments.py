"""Customer segmentation for marketing and customer care."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank
from cellfolio.operators.ranking import compute_exact_quantile
from cellfolio.storage.workspace import materialise
from cellfolio.subscribers.persona import aggregate_by_msisdn
from cellfolio.subscribers.profile import YES


def build_segment_summary(persona: DataFrame) -> DataFrame:
    """Summarise revenue and network quality by age band, gender and spend class."""
    age = F.col("age")
    age_band = (
        F.when(age >= 60, "60+")
        .when(age >= 40, "40-59")
        .when(age >= 25, "25-39")
        .when(age >= 0, "0-24")
        .otherwise("unknown")
    )
    mean_cols = {
        "mean_arpu": "arpu_t",
        "mean_low_rate": "low_rate",
        "mean_payment_succ": "p_http_re_succ",
    }
    attribute_cols = ("age", "gender", "package_type", "b_fusion")
    subscribers = aggregate_by_msisdn(
        persona, *attribute_cols, *mean_cols.values(), drops=F.sum("emergency_drop")
    )
    return subscribers.groupBy(
        age_band.alias("age_band"), "gender", "package_type"
    ).agg(
        F.count("*").alias("subscribers"),
        F.count_if(F.col("drops") > 0).alias("with_drops"),
        F.count_if(F.col("b_fusion") == YES).alias("fusion_subscribers"),
        *(F.avg(column).alias(name) for name, column in mean_cols.items()),
    )


def find_high_value_at_risk(
    persona: DataFrame,
    top_share: Fraction = Fraction(1, 5),
    min_drops: int = 2,
    min_slow_pct: float = 50.0,
    min_weak_pct: float = 20.0,
) -> DataFrame:
    """Return the top-ARPU MSISDNs with drops, slow downloads or weak signal on any of their SIMs.

    The ARPU threshold is an exact quantile, and all ties at the threshold are included.
    """
    output_cols = ("arpu_t", "starts", "contract_end")
    risk_conditions = {
        "drops": F.sum("emergency_drop") >= min_drops,
        "slow": F.max("low_rate") >= min_slow_pct,
        "weak": F.max(F.when(is_not_blank("imsi"), F.col("s_rsrp3"))) >= min_weak_pct,
    }
    risk_labels = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in risk_conditions.items())
    )
    billed = persona.dropna(subset="arpu_t")
    subscribers = materialise(
        aggregate_by_msisdn(billed, *output_cols, symptoms=risk_labels), "payers"
    )
    arpu_counts = subscribers.groupBy("arpu_t").count()
    arpu_threshold = compute_exact_quantile(
        arpu_counts, [], "arpu_t", "count", top_share, descending=True
    ).scalar()
    return subscribers.filter(
        (F.col("arpu_t") >= arpu_threshold) & (F.col("symptoms") != "")
    )
