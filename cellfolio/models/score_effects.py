"""Estimate the effects of signal, drops, slow downloads and spend on survey scores."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank
from cellfolio.subscribers.persona import aggregate_by_msisdn
from cellfolio.subscribers.satisfaction import get_latest_scores

FACTORS = ("avg_rspr", "avg_rspq", "emergency_drop", "low_rate", "arpu_t")
# Correlations are accurate to about 1e-15, so an eigenvalue below this tolerance is treated as
# perfect collinearity.
_RANK_TOLERANCE = 1e-12


def estimate_score_effects(persona: DataFrame, answers: DataFrame) -> DataFrame:
    """Return OLS coefficients of the score on ``FACTORS``, using respondents with complete data."""
    subscribers = aggregate_by_msisdn(
        persona.filter(is_not_blank("imsi")),
        "low_rate",
        "arpu_t",
        avg_rspr=F.avg("avg_rspr"),
        avg_rspq=F.avg("avg_rspq"),
        emergency_drop=F.sum("emergency_drop"),
    )
    respondents = subscribers.join(get_latest_scores(answers), "msisdn").dropna(
        subset=FACTORS
    )
    count, coefficients = fit_least_squares(respondents, FACTORS, "score")
    terms = F.arrays_zip(
        F.lit(["intercept", *FACTORS]).alias("term"),
        F.lit(coefficients).cast("array<double>").alias("coefficient"),
    )
    return persona.sparkSession.range(1, numPartitions=1).select(
        F.inline(terms), F.lit(count).cast("long").alias("respondents")
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[int, list[float | None]]:
    """Return the row count and ``[intercept, *slopes]``, whose values are None if not unique.

    One aggregation computes the means and covariances; only that small system is solved on the
    driver. Spark's built-in regression would silently pick one solution for collinear features.
    """
    columns = [*features, target]
    count, means, covariances = df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in columns)),
        F.array(*(F.covar_pop(*sorted((x, y))) for x in features for y in columns)),
    ).first()
    null_result = count, [None] * len(columns)
    if count < len(columns):
        return null_result

    cov_matrix = np.reshape(covariances, (len(features), len(columns)))
    feature_cov = cov_matrix[:, :-1]
    target_cov = cov_matrix[:, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if not (np.isfinite(cov_matrix).all() and stddevs.all()):
        return null_result
    correlations = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(correlations, tol=_RANK_TOLERANCE) < len(features):
        return null_result
    slopes = np.linalg.solve(correlations, target_cov / stddevs) / stddevs
    return count, [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
