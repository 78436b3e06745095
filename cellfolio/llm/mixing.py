"""Corpus resampling to target domain weights, with soft assignment of documents to domains.

Each document ``d`` gets a sampling rate ``r``, its expected number of copies. Given its token count
``t`` and posterior ``p``, the expected token count of domain ``k`` is the sum of ``r * t * p[k]``.
Projected gradient descent minimises the squared errors against the targets, each divided by the
domain's token count. With this scaling, a step size of one is always stable and small domains
converge as fast as large ones.

Each step adds the dot product of the posterior and a small update vector to every rate, then clips
it. Rates therefore depend only on the posteriors and the step history: an iteration is a single
aggregation over a narrow table, with no intermediate writes and no shuffle of the documents.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.domains import DomainModel
from cellfolio.llm.frames import materialize, unique_column_name, with_struct_fields


def mix_to_targets(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    token_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``posterior``, the most likely ``domain``, ``rate`` and ``copies``.

    Tokens are words. ``copies`` is the rate rounded stochastically using a hash of the id and text,
    so duplicate rows get the same result and ids may be null. Null or blank text has no tokens and
    rate 0. Ties between domains are broken by name. Infeasible targets get the least-squares
    solution. If none of the model's domains has a positive weight, all texts get the rate
    ``token_share``.

    Args:
        weights: the target weight of each domain, normalised over the model's domains. Missing
            domains default to 0.
        token_share: the output token count, as a multiple of the corpus token count.
        max_rate: the maximum expected number of copies of a document.
        tolerance: fitting stops once a step changes no domain by more than this share of the
            target tokens.
    """
    if min([*weights.values(), token_share, max_rate]) < 0:
        raise ValueError("weights, token share and rate limit cannot be negative")
    scored = with_struct_fields(documents, model.predict(text_column))
    domain_weights = np.array([weights.get(domain, 0.0) for domain in model.domains])
    initial_rate = min(token_share, max_rate)
    steps = []
    if domain_weights.any():
        posteriors = materialize(scored.select("n_tokens", "posterior"), "posteriors")
        available_tokens = _expected_tokens(posteriors, F.lit(1.0), len(domain_weights))
        targets = (
            domain_weights / domain_weights.sum() * token_share * available_tokens.sum()
        )
        totals = initial_rate * available_tokens
        max_delta = np.inf
        while len(steps) < max_steps and max_delta > tolerance * targets.sum():
            steps.append((targets - totals) / np.maximum(available_tokens, 1.0))
            new_totals = _expected_tokens(
                posteriors,
                _sampling_rate(initial_rate, steps, max_rate),
                len(domain_weights),
            )
            totals, max_delta = new_totals, np.abs(new_totals - totals).max()

    rate = F.when(
        F.col("n_tokens") > 0, _sampling_rate(initial_rate, steps, max_rate)
    ).otherwise(0.0)
    top_domain_index = (
        F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    )
    domain = F.get(F.lit(model.domains).cast("array<string>"), top_domain_index)
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 24)
        / 2.0**40
    )
    with_rates = with_struct_fields(
        scored, F.struct(domain.alias("domain"), rate.alias("rate"))
    )
    return with_rates.withColumn("copies", F.floor(F.col("rate") + uniform_sample))


def resample_by_copies(documents: DataFrame) -> DataFrame:
    """Replicate each output row of :func:`mix_to_targets` ``copies`` times."""
    copy_column = unique_column_name(documents, "copy")
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return documents.withColumn(copy_column, F.explode(repeats)).drop(copy_column)


def _sampling_rate(
    initial_rate: float, steps: Sequence[np.ndarray], max_rate: float
) -> Column:
    """Return a document's rate after the steps, clipping to ``[0, max_rate]`` after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        domain_indices = range(len(steps[0]))
        updated_rate = sum(
            (F.col("posterior")[k] * step[k] for k in domain_indices), rate
        )
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

    if not steps:
        return F.lit(float(initial_rate))
    # Round away floating-point noise from partition summation order, so reruns are reproducible.
    history = F.from_json(
        F.lit(str(np.round(steps, 9).tolist())), "array<array<double>>"
    )
    return F.aggregate(history, F.lit(float(initial_rate)), apply_step)


def _expected_tokens(posteriors: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    weighted = with_struct_fields(
        posteriors, F.struct((rate * F.col("n_tokens")).alias("tokens"))
    )
    totals = weighted.agg(
        *(F.sum(F.col("tokens") * F.col("posterior")[k]) for k in range(n_domains))
    )
    return np.array([total or 0.0 for total in totals.first()])
