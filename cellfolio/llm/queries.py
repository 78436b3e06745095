"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.llm import bpe
from cellfolio.llm.boilerplate import remove_boilerplate
from cellfolio.llm.jaccard import cluster_near_duplicates
from cellfolio.llm.jaccard_tiles import Similarity
from cellfolio.llm.licenses import scan_licenses
from cellfolio.llm.main_text import extract_main_text
from cellfolio.llm.mixing import mix_to_targets
from cellfolio.llm.neighbours import build_index, search
from cellfolio.llm.quality import apply_quality_rules
from cellfolio.llm.recipe import DOMAIN_WEIGHTS, train_domain_classifier, read_table
from cellfolio.llm.repeats import remove_duplicate_substrings
from cellfolio.llm.sharding import assign_shards


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte substring and return removal statistics per document."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    evaluated = apply_quality_rules(documents).drop("text")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns += ["base_failed", "kept"]
    return evaluated.select(
        *leading_columns,
        *(name for name in evaluated.columns if name not in leading_columns)
    )


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size, and add a checksum."""
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    documents = read_table(spark, tables_dir, "documents").withColumn(
        "text_crc32", checksum
    )
    return assign_shards(documents, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def domain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute sampling rates that match the target domain weights and preserve corpus size."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_domain_classifier(spark, tables_dir)
    posterior = F.map_from_arrays(
        F.lit(model.domains).cast("array<string>"), "posterior"
    )
    return mix_to_targets(documents, model, DOMAIN_WEIGHTS).select(
        "doc_id",
        "n_tokens",
        "domain",
        F.to_json(posterior).alias("posterior"),
        "rate",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids, decoded in map(pa.StructArray.flatten, batches):
            packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
            columns = {
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in packed],
                "decoded_sha256": [
                    hashlib.sha256(text.as_py()).hexdigest() for text in decoded
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    digest_udf = F.arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    documents = read_table(spark, tables_dir, "documents")
    summary = digest_udf(bpe.round_trip(documents, bpe.read_ranks()))
    return documents.select("doc_id", F.inline(F.array(summary)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over 3-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, tables_dir, "documents"), Similarity(3, 90)
    )
