"""Corpus configuration: table locations, domain definitions and target mixture weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.llm.domains import DomainModel, fit_domain_model

# Target token shares. Smaller languages are upsampled; low-quality and toxic text get zero weight.
DOMAIN_WEIGHTS = {
    "en": 0.49,
    "de": 0.19,
    "fr": 0.19,
    "es": 0.13,
    "low_quality": 0.0,
    "toxic": 0.0,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def labelled_domain() -> Column:
    """Return a labelled document's domain: ``toxic``, ``low_quality`` or else its language."""
    return (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when(F.col("quality") == 1, F.col("lang"))
    )


def train_domain_classifier(spark: SparkSession, tables_dir: str) -> DomainModel:
    """Fit the domain classifier on the documents that appear in the ``labels`` table."""
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", "quality", "toxic"
    )
    return fit_domain_model(
        read_table(spark, tables_dir, "documents"), labels, labelled_domain()
    )
