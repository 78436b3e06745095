"""Model training and scoring jobs over a directory of Parquet tables."""

import json
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cellfolio.models import detractors, usage_types
from cellfolio.models.cell_load import backtest_last_day
from cellfolio.models.latency_effects import estimate_latency_factors
from cellfolio.models.score_effects import estimate_score_effects
from cellfolio.sources.layouts import ANSWERS, HTTP, LTE_COUNTERS
from cellfolio.sources.tables import read_table
from cellfolio.storage.files import Location
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.workspace import materialise, new_work_path
from cellfolio.subscribers.queries import DEFAULT_AS_OF, persona_table


def detractor_prediction(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train the detractor model and compute a risk score for every subscriber.

    Writes ``model``, ``scores`` and the test metrics ``quality.json`` under ``output``.
    """
    output = output or new_work_path(spark, "detractors")
    features = detractors.build_subscriber_features(
        persona_table(spark, tables_dir, as_of)
    )
    answers = read_table(spark, tables_dir, ANSWERS)
    labelled = materialise(detractors.with_labels(features, answers), "features")

    # Reload the saved model for scoring. A freshly fitted model would serialise its training
    # summary, and with it the SparkSession, into every task.
    detractors.train(labelled).save(f"{output}/model")
    model = PipelineModel.load(f"{output}/model")
    predictions = detractors.with_risk(model, labelled).select(
        "msisdn", "split", "label", "risk"
    )
    scores = write_table(predictions, f"{output}/scores")
    metrics = detractors.evaluate_test_split(scores)
    Location(spark, f"{output}/quality.json").publish_text(json.dumps(metrics))
    return scores


def detractor_scores(
    spark: SparkSession, tables_dir: str, model: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score every subscriber's detractor risk with a previously saved model, without retraining."""
    features = detractors.build_subscriber_features(
        persona_table(spark, tables_dir, as_of)
    )
    return detractors.with_risk(PipelineModel.load(model), features).select(
        "msisdn", "risk"
    )


def score_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effects of signal, drops, slow downloads and spend on survey scores."""
    return estimate_score_effects(
        persona_table(spark, tables_dir), read_table(spark, tables_dir, ANSWERS)
    )


def subscriber_clusters(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Fit six subscriber usage clusters. Writes ``members`` and ``centres`` under ``output``."""
    output = output or new_work_path(spark, "usage-types")
    usage_shares = materialise(
        usage_types.compute_usage_shares(read_table(spark, tables_dir, HTTP)), "mixes"
    )
    centroids = usage_types.fit_centroids(usage_shares)
    assignments = write_table(
        usage_types.assign_clusters(usage_shares, centroids), f"{output}/members"
    )
    write_table(
        usage_types.describe_clusters(assignments, centroids), f"{output}/centres"
    )
    return assignments


def lte_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest a day-ahead forecast of hourly connection attempts per 4G cell on the last day."""
    return backtest_last_day(read_table(spark, tables_dir, LTE_COUNTERS))


def latency_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate cell and host effects on response latency, each controlling for the other."""
    return estimate_latency_factors(read_table(spark, tables_dir, HTTP))
