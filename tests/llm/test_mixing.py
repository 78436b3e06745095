"""Test the domain classifier on held-out labels, and domain mixing against target weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellfolio.llm.domains import fit_domain_model
from cellfolio.llm.mixing import resample_by_copies, mix_to_targets
from cellfolio.llm.recipe import labelled_domain, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and a fitted model. ``a`` is the majority domain; 10% are ambiguous."""
    domains = ["abaacaabab"[n % 10] if n % 10 else "abc"[n % 3] for n in range(1_500)]
    texts = [
        generate_text(n, 20 + n % 30, 40).replace("w", domain if n % 10 else "w")
        for n, domain in enumerate(domains)
    ]
    docs_df = create_documents_df(spark, texts)
    labels_df = create_df(spark, "doc_id long, name string", enumerate(domains[:600]))
    return docs_df, fit_domain_model(docs_df, labels_df, F.col("name"))


def compute_domain_token_shares(mixed_df, weight_col):
    token_counts, posteriors, weights = map(
        np.array,
        zip(*collect_sorted_rows(mixed_df, "n_tokens", "posterior", weight_col)),
    )
    return (token_counts * weights) @ posteriors / token_counts.sum()


def test_expected_and_sampled_token_shares_match_targets(corpus):
    mixed_df = mix_to_targets(
        *corpus, {"a": 2, "b": 2, "c": 1}, token_share=1.5, tolerance=1e-5
    )
    assert compute_domain_token_shares(mixed_df, "rate") == pytest.approx(
        [0.6, 0.6, 0.3], abs=1e-3
    )
    assert compute_domain_token_shares(mixed_df, "copies") == pytest.approx(
        [0.6, 0.6, 0.3], abs=0.02
    )
    sample_counts_df = resample_by_copies(mixed_df).groupBy("doc_id").count()
    assert collect_sorted_rows(sample_counts_df) == collect_sorted_rows(
        mixed_df.filter("copies > 0"), "doc_id", "copies"
    )


def test_infeasible_targets_converge_to_constrained_optimum(corpus):
    """At the optimum, a projected gradient step leaves the sampling rates unchanged."""
    mixed_df = mix_to_targets(
        *corpus, {"b": 1, "c": 4}, max_rate=2, tolerance=1e-6, max_steps=80
    )
    input_shares = compute_domain_token_shares(
        mixed_df.withColumn("once", F.lit(1)), "once"
    )
    scaled_residuals = (
        np.array([0, 0.2, 0.8]) - compute_domain_token_shares(mixed_df, "rate")
    ) / input_shares
    posteriors, rates = map(
        np.array, zip(*collect_sorted_rows(mixed_df, "posterior", "rate"))
    )
    assert (rates.min(), rates.max()) == (0, 2)
    assert np.clip(rates + posteriors @ scaled_residuals, 0, 2) == pytest.approx(
        rates, abs=0.03
    )


def test_handles_edge_case_inputs(spark, corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a1 a2"),
        *[(50, "b1 b2")] * 2,
        (60, generate_text(1, 200_000)),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "rate",
        "posterior",
        "domain",
    )
    actual = collect_sorted_rows(
        mix_to_targets(docs_df, corpus[1], {"a": 1, "b": 1, "z": 9}),
        "doc_id",
        "rate",
        "copies",
    )
    assert len(actual) == len(rows) and all(0 <= rate <= 4 for _, rate, _ in actual)
    assert actual[1:4] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)] and actual[-2] == actual[-3]
    assert (
        mix_to_targets(create_documents_df(spark, []), corpus[1], {"a": 1}).collect()
        == []
    )


def test_uses_uniform_sampling_rate_without_labels(spark):
    docs_df = create_documents_df(spark, ["some words", None])
    labels_df = create_df(spark, "doc_id long, name string", [(0, None), (None, "a")])
    mixed_df = mix_to_targets(
        docs_df, fit_domain_model(docs_df, labels_df, F.col("name")), {"a": 1}, 2.0
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "domain", "copies") == [
        (0, None, 2),
        (1, None, 0),
    ]


def test_classifier_recall_on_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    model = fit_domain_model(docs_df, labels_df.filter(~is_held_out), labelled_domain())
    predictions_df = mix_to_targets(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), model, {}
    )
    is_correct = (F.col("domain") == labelled_domain()).cast("int")
    recalls = dict(
        predictions_df.groupBy(labelled_domain()).agg(F.avg(is_correct)).collect()
    )
    # In 40% of toxic texts the only signal is rare words, recognised by their stems if at all.
    assert recalls.pop("toxic") > 0.85
    assert len(recalls) == 5 and min(recalls.values()) > 0.9, recalls
