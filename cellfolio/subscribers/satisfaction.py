"""Customer satisfaction surveys: invitee sampling and Net Promoter Score (NPS)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.columns import percentage
from cellfolio.operators.ranking import (
    get_max_row_per_key,
    quantile_rank,
    with_row_numbers,
)
from cellfolio.subscribers.persona import aggregate_by_msisdn
from cellfolio.subscribers.profile import get_latest_contracts

# Scores range from 0 to 10. Promoters score at least 9 and detractors at most 6.
MIN_PROMOTER_SCORE = 9
MAX_DETRACTOR_SCORE = 6


def get_latest_scores(responses: DataFrame) -> DataFrame:
    """Return the latest valid ``score`` for each MSISDN, ignoring refusals."""
    valid_responses = responses.filter(
        F.isnotnull("msisdn") & F.col("score").between(0, 10)
    )
    return get_max_row_per_key(
        valid_responses, "msisdn", ["answered_at", "response_id", "score"]
    ).select("msisdn", "score")


def compute_net_promoter_scores(persona: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute NPS (% promoters minus % detractors) for each segment of each dimension."""
    dimension_cols = ("gender", "starts", "contract_type", "b_fusion", "package_type")
    drop_flag = F.when(F.max("emergency_drop") > 0, "yes").otherwise("no")
    promoters = F.count_if(F.col("score") >= MIN_PROMOTER_SCORE)
    detractors = F.count_if(F.col("score") <= MAX_DETRACTOR_SCORE)
    return (
        aggregate_by_msisdn(persona, *dimension_cols, dropped=drop_flag)
        .join(get_latest_scores(responses), "msisdn")
        .withColumn("package_type", F.col("package_type").cast("string"))
        .unpivot("score", [*dimension_cols, "dropped"], "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("respondents"),
            promoters.alias("promoters"),
            detractors.alias("detractors"),
            percentage(promoters - detractors, F.count("*")).alias("net_score"),
        )
    )


def sample_survey_invitees(
    contracts: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Sample MSISDNs stratified by star rating and gender, rounding each sample size up.

    MSISDNs are ordered by a seeded hash, so the sample is deterministic for a given seed.
    ``weight`` is the sampling weight: the number of MSISDNs each invitee represents.
    """
    strata_cols = ["starts", "gender"]
    candidates = get_latest_contracts(contracts.dropna(subset="msisdn")).select(
        "msisdn", *strata_cols, F.xxhash64(F.lit(seed), "msisdn").alias("lot")
    )
    sample_size = quantile_rank(fraction)
    sampled = with_row_numbers(
        candidates,
        strata_cols,
        order_by=["lot", "msisdn"],
        band=F.shiftright("lot", 52),
        wanted=F.col("first_place") <= sample_size,
    )
    stratum_size = F.col("group_rows")
    return sampled.select(
        "msisdn",
        *strata_cols,
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight")
    )
