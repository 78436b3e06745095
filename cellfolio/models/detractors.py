"""Predict NPS detractors with a classifier trained on survey respondents."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import is_not_blank, plain_integer
from cellfolio.radio.coverage import COVERAGE_COLUMNS
from cellfolio.subscribers.persona import aggregate_by_msisdn
from cellfolio.subscribers.satisfaction import MAX_DETRACTOR_SCORE, get_latest_scores
from cellfolio.traffic.categories import CATEGORIES
from cellfolio.traffic.quality import HTTP_COLUMNS

CATEGORICAL_FEATURES = ("gender", "starts", "contract_type", "b_fusion")
NUMERIC_FEATURES = (
    "age",
    "duration",
    "arpu_t",
    *HTTP_COLUMNS,
    "emergency_drop",
    *COVERAGE_COLUMNS,
)
# Unbounded features are log-scaled so that no finite outlier dominates the fit.
UNBOUNDED_FEATURES = (
    *("arpu_t", "dl_rate_data", "emergency_drop", "avg_rspr", "avg_rspq", *CATEGORIES),
    *(name for name in HTTP_COLUMNS if name.endswith("_latency")),
)
# MSISDNs ending in these digits are held out, so the train/test split is stable across runs.
TEST_MSISDN_SUFFIXES = ("0", "5")
# Invalid feed values such as 1e400 make a feature infinite or NaN; treat those as missing.
_FINITE_OR_NULL_SQL = "CASE WHEN abs({0}) < double('infinity') THEN {0} END"


def build_subscriber_features(persona: DataFrame) -> DataFrame:
    """Build one feature row per MSISDN, summing drops and averaging coverage across its SIMs."""
    sim_aggs = {
        name: F.avg(F.when(is_not_blank("imsi"), F.col(name)))
        for name in COVERAGE_COLUMNS
    }
    sim_aggs["emergency_drop"] = F.sum("emergency_drop")
    msisdn_columns = [
        name
        for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
        if name not in sim_aggs
    ]
    log_scaled = {
        name: F.signum(name) * F.log1p(F.abs(name)) for name in UNBOUNDED_FEATURES
    }
    return aggregate_by_msisdn(persona, *msisdn_columns, **sim_aggs).withColumns(
        {**log_scaled, "duration": plain_integer("duration")}
    )


def with_labels(features: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``label`` (1 for a detractor) and ``split``: ``train``, ``test`` or ``unlabelled``."""
    split = (
        F.when(F.isnull("score"), "unlabelled")
        .when(F.substring("msisdn", -1, 1).isin(*TEST_MSISDN_SUFFIXES), "test")
        .otherwise("train")
    )
    label = (F.col("score") <= MAX_DETRACTOR_SCORE).cast("int")
    features_with_scores = features.join(get_latest_scores(answers), "msisdn", "left")
    return features_with_scores.withColumns({"split": split, "label": label}).drop(
        "score"
    )


def train(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit an elastic-net logistic regression on the ``train`` split only.

    Missing numeric features are imputed with the training mean, which is saved with the model. If
    either class is absent, return a constant model that predicts the smoothed detractor rate.
    """
    train_df = labelled.filter(F.col("split") == "train")
    finite_exprs = [_FINITE_OR_NULL_SQL.format(name) for name in NUMERIC_FEATURES]
    row_count, detractor_count, *means = train_df.selectExpr(
        "count(*)", "count_if(label = 1)", *(f"avg({expr})" for expr in finite_exprs)
    ).first()
    if not 0 < detractor_count < row_count:
        prior = (detractor_count + 1) / (row_count + 2)
        constant_sql = (
            f"SELECT *, {1 - prior}D AS content, {prior}D AS detractor FROM __THIS__"
        )
        assembler = VectorAssembler(
            inputCols=["content", "detractor"], outputCol="probability"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql), assembler])

    imputed_columns = {
        f"{name}_filled": f"coalesce({expr}, {mean or 0.0}D)"
        for name, expr, mean in zip(NUMERIC_FEATURES, finite_exprs, means)
    }
    impute_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in imputed_columns.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES), outputCol="traits", numFeatures=256
        ),
        VectorAssembler(inputCols=[*imputed_columns, "traits"], outputCol="features"),
        LogisticRegression(
            regParam=reg_param, elasticNetParam=0.8, maxIter=25, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted detractor probability. Survey answers are not required."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def evaluate_test_split(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row and detractor counts, Brier score and ROC AUC of the ``test`` split."""
    test_df = predictions.filter(F.col("split") == "test")
    metrics = test_df.agg(
        F.count("*").alias("test_numbers"),
        F.count_if(F.col("label") == 1).alias("detractors"),
        F.avg(F.pow(F.col("risk") - F.col("label"), 2)).alias("brier_score"),
    ).first()
    auc = None
    if 0 < metrics.detractors < metrics.test_numbers:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
    return {**metrics.asDict(), "area_under_roc": auc}
