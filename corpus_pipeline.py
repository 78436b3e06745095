"""Build a filtered, deduplicated, domain-mixed and tokenised training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.llm import bpe
from cellfolio.llm.boilerplate import remove_boilerplate
from cellfolio.llm.frames import materialize, to_utf8, with_struct_fields
from cellfolio.llm.jaccard import drop_near_duplicates
from cellfolio.llm.mixing import resample_by_copies, mix_to_targets
from cellfolio.llm.quality import apply_quality_rules
from cellfolio.llm.recipe import DOMAIN_WEIGHTS, train_domain_classifier, read_table

# The token budget is small enough to reach the target weights without repeating a document.
MIX_TOKEN_SHARE = 0.7


def _pack_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or symbol-heavy, or have no text."""
    return (
        apply_quality_rules(_pack_row_struct(docs, "text"))
        .filter("kept")
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each only in its first document.

    Modified documents get an updated ``n_chars`` and are dropped if left blank. Documents with no
    removed lines pass through unchanged, even if their text is null or empty.
    """
    cleaned_df = remove_boilerplate(
        _pack_row_struct(docs, "doc_id", "source", "text"), keep_first=True
    )
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to the target domain weights, skipping documents with no words."""
    model = train_domain_classifier(spark, sf_dir)
    packed_df = _pack_row_struct(docs, "doc_id", "text")
    mixed_df = mix_to_targets(
        packed_df, model, DOMAIN_WEIGHTS, MIX_TOKEN_SHARE, max_rate=1.0
    )
    return resample_by_copies(mixed_df).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (empty for null text) and whether they round-trip."""
    return with_struct_fields(docs, bpe.round_trip(docs, bpe.read_ranks())).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_bytes") == to_utf8("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("domain_mix", mix_domains),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir), stage_name)
    return docs
