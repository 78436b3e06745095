"""Tests validating sketches, samples and models against exact results and held-out data."""

import json
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellfolio.models import detractors
from cellfolio.models import queries as models
from cellfolio.models.cell_load import backtest_last_day
from cellfolio.models.duckdb_sql import HOURLY_LOAD_SQL, RESPONDENT_FACTORS_SQL
from cellfolio.models.score_effects import FACTORS, fit_least_squares
from cellfolio.sources.layouts import ANSWERS, CONTRACTS, HTTP, LTE_COUNTERS
from cellfolio.sources.tables import read_table
from cellfolio.storage.workspace import materialise
from cellfolio.subscribers.queries import persona_table
from cellfolio.subscribers.satisfaction import sample_survey_invitees
from cellfolio.traffic import queries as traffic
from cellfolio.traffic import sketches
from cellfolio.traffic.categories import CATEGORIES
from cellfolio.traffic.duckdb_sql import (
    ACTIVE_SIMS_SQL,
    CATEGORY_COUNTS_SQL,
    SORTED_LATENCIES_SQL,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_df,
    create_source_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def largest():
    return get_data_dir("sf0.1")


@pytest.fixture(params=["largest", "awkward", "empty"])
def tables(request, largest, folders):
    return folders.get(request.param, largest)


def test_approx_active_sims_are_close_to_exact_counts(spark, tables):
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(traffic.approx_active_sims(spark, tables))
    }
    expected = {row[:3]: row[3] for row in run_sql(ACTIVE_SIMS_SQL, tables).fetchall()}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_merged_daily_sketches_do_not_double_count_sims(spark):
    sims_by_day = {"1": range(30_000), "2": range(20_000, 50_000)}
    rows = (
        {"eci": "a", "ds": day, "imsi": str(sim)}
        for day, sims in sims_by_day.items()
        for sim in sims
    )
    daily_sketches_df = sketches.build_sim_sketches(
        create_source_df(spark, HTTP, *rows)
    )
    actual = collect_sorted_rows(
        sketches.estimate_distinct_sims(daily_sketches_df.groupBy())
    )
    assert actual == [(60_000, pytest.approx(50_000, rel=0.03))]


def test_percentile_rank_error_is_within_half_a_percent(spark, tables):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            traffic.approx_latency_percentiles(spark, tables)
        )
    }
    for cell, service, latencies in run_sql(SORTED_LATENCIES_SQL, tables).fetchall():
        count, *estimates = actual.pop((cell, service))
        assert count == len(latencies) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]
    assert not actual


def test_invitees_are_a_reproducible_ten_percent_stratified_sample(spark, strained):
    stratum_sizes = {"large": 3000, "odd": 25, None: 1}
    rows = [
        {"msisdn": f"{s}:{n}", "starts": s}
        for s, size in stratum_sizes.items()
        for n in range(size)
    ]
    sample = collect_sorted_rows(
        sample_survey_invitees(
            create_source_df(spark, CONTRACTS, *rows, {"starts": "no number"})
        )
    )
    assert Counter(
        (stratum, size, weight) for _, stratum, _, size, weight in sample
    ) == {
        ("large", 3000, 10): 300,
        ("odd", 25, 25 / 3): 3,
        (None, 1, 1): 1,
    }
    bucket_counts = Counter(
        int(row[0].partition(":")[2]) // 1000 for row in sample if row[1] == "large"
    )
    assert all(70 < count < 130 for count in bucket_counts.values())

    assert (
        collect_sorted_rows(
            sample_survey_invitees(
                create_source_df(strained, CONTRACTS, *rows[::-1], *rows[:99])
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            sample_survey_invitees(create_source_df(spark, CONTRACTS, *rows), seed=1)
        )
        != sample
    )


def test_detractor_model_meets_auc_threshold_on_test_split(spark, largest, tmp_path):
    scores_df = models.detractor_prediction(spark, largest, str(tmp_path))
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.msisdn.is_unique and scores_pdf.risk.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert len(test_pdf) >= 200 and test_pdf.msisdn.str.endswith(("0", "5")).all()

    positive_scores, negative_scores = (
        test_pdf.risk[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.70
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    rescored_df = models.detractor_scores(spark, largest, str(tmp_path / "model"))
    assert_same_rows(
        collect_sorted_rows(rescored_df),
        collect_sorted_rows(scores_df, "msisdn", "risk"),
    )


@pytest.fixture(scope="module")
def labelled(spark, folders):
    features_df = detractors.build_subscriber_features(
        persona_table(spark, folders["supplied"])
    )
    answers_df = read_table(spark, folders["supplied"], ANSWERS)
    return materialise(detractors.with_labels(features_df, answers_df), "labelled")


def test_non_finite_features_are_treated_as_missing(labelled):
    non_finite_columns = {
        "low_rate": F.lit(math.nan),
        "indoor": F.when(F.col("age") > 40, math.inf),
    }
    corrupted_df = labelled.withColumns(non_finite_columns)
    risks = collect_sorted_rows(
        detractors.with_risk(detractors.train(corrupted_df), corrupted_df), "risk"
    )
    assert all(0 < risk < 1 for (risk,) in risks)


def test_held_out_labels_do_not_leak_into_training(labelled):
    flipped_df = labelled.withColumn(
        "label", F.expr("if(split = 'test', 1 - label, label)")
    )
    original_coefs, flipped_coefs = (
        detractors.train(df).stages[-1].coefficients for df in (labelled, flipped_df)
    )
    assert np.allclose(original_coefs.toArray(), flipped_coefs.toArray())


def test_score_effects_match_numpy_least_squares(spark, largest):
    respondents = run_sql(RESPONDENT_FACTORS_SQL, largest).fetchall()
    rows = np.array([row for row in respondents if None not in row])
    coefficients = np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0].tolist()
    expected = [
        (term, value, len(rows))
        for term, value in zip(("intercept", *FACTORS), coefficients)
    ]
    assert_same_rows(
        collect_sorted_rows(models.score_drivers(spark, largest)), sorted(expected)
    )


@pytest.mark.parametrize(
    "second", [lambda x: 0.1, lambda x: 0.3 * x + 7], ids=["constant", "line"]
)
def test_rank_deficient_fit_returns_null_coefficients(spark, second):
    df = create_df(
        spark,
        "a double, b double, y double",
        [(x, second(x), x % 3) for x in range(50)],
    )
    assert fit_least_squares(df.repartition(3), ["a", "b"], "y") == (50, [None] * 3)


def test_clusters_are_compact_and_assign_subscribers_to_nearest_centroid(
    spark, largest, tmp_path
):
    assignments = collect_sorted_rows(
        models.subscriber_clusters(spark, largest, str(tmp_path))
    )
    counts = {
        row[0]: row[1:] for row in run_sql(CATEGORY_COUNTS_SQL, largest).fetchall()
    }
    active_msisdns = {msisdn for msisdn, row in counts.items() if sum(row) >= 10} - {
        None,
        "",
        "\\N",
    }
    msisdns, totals, cluster_ids, distances = map(np.array, zip(*assignments))
    assert sorted(active_msisdns) == list(msisdns)

    usage_shares = np.array([counts[msisdn] for msisdn in msisdns]) / totals[:, None]
    centroids_df = spark.read.parquet(str(tmp_path / "centres"))
    centroids = np.array(
        collect_sorted_rows(centroids_df, "cluster_id", "subscribers", *CATEGORIES)
    )
    assert (
        centroids[:, 1].tolist() == np.bincount(cluster_ids).tolist()
        and len(centroids) <= 6
    )
    centroid_distances = np.linalg.norm(
        usage_shares[:, None] - centroids[:, 2:], axis=2
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).all()
    assert np.allclose(centroid_distances.min(axis=1), distances)
    assert (distances**2).sum() <= 0.4 * (
        (usage_shares - usage_shares.mean(axis=0)) ** 2
    ).sum()


def test_forecast_is_no_worse_than_previous_day_baseline(spark, largest):
    loads = {row[:3]: row[3] for row in run_sql(HOURLY_LOAD_SQL, largest).fetchall()}
    hourly_forecasts = collect_sorted_rows(models.lte_load_forecast(spark, largest))
    assert set(Counter(row[:2] for row in hourly_forecasts).values()) == {24}

    errors = []
    for *cell, hour, actual, forecast in hourly_forecasts:
        assert actual == loads.get((*cell, hour)) and 0 <= forecast < math.inf
        baseline = loads.get((*cell, hour - timedelta(days=1)))
        if None not in (actual, baseline):
            errors.append((abs(forecast - actual), abs(baseline - actual)))
    forecast_error, baseline_error = np.sum(errors, axis=0)
    assert len(errors) > 1000 and forecast_error <= baseline_error


def test_backtest_excludes_held_out_day_from_training(spark):
    history = [("old", 28, "10"), ("old", 28, "4"), ("old", 29, "20")]
    loads = [*history, ("old", 30, "900"), ("new", 30, "5")]
    rows = (
        {
            "lncel_enb_id": cell,
            "period_start": f"2018-03-{day} 08:00:00",
            "rrc_att": load,
        }
        for cell, day, load in loads
    )
    counters_df = create_source_df(spark, LTE_COUNTERS, *rows).fillna(
        {"lncel_lcr_id": "1"}
    )
    forecast = collect_sorted_rows(
        backtest_last_day(counters_df), "lncel_enb_id", "actual", "forecast"
    )
    assert forecast == [("old", None, 15)] * 23 + [("old", 900, 15)]
