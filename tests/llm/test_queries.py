"""Tests for corpus jobs: reference SQL parity, physical plans and each pipeline stage."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellfolio.llm import duckdb_sql, queries
from cellfolio.llm.frames import materialize
from cellfolio.llm.recipe import DOMAIN_WEIGHTS, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    get_data_dir,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.line_dedup, duckdb_sql.WITHOUT_BOILERPLATE_SQL),
        (queries.jaccard_groups, duckdb_sql.JACCARD_GROUPS_SQL),
    ],
    ids=["line_dedup", "jaccard_groups"],
)
def test_jobs_match_reference_sql(spark, job, statement):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert collect_sorted_rows(job(spark, data_dir)) == sorted(
            connection.sql(statement).fetchall()
        )


def test_shard_rows_include_size_and_checksum(spark):
    data_dir = get_data_dir("sf0.001")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.byte_shards(spark, data_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )


@pytest.mark.parametrize(
    "job", [queries.quality_rules, queries.bpe_round_trip, queries.page_texts]
)
def test_per_document_jobs_use_one_arrow_eval_and_no_shuffle(spark, job):
    plan = get_executed_plan(job(spark, get_data_dir("sf0.001")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_each_stage_transforms_documents_and_preserves_schema(spark):
    data_dir = get_data_dir("sf0.01")
    base_text = generate_text(1, 300)
    duplicate_text = generate_text(2, 300)
    texts = [
        base_text,
        replace_random_words(base_text, 1, 2),
        *[duplicate_text] * 12,
        "spam " * 80,
        *EDGE_CASE_TEXTS,
    ]
    injected_rows = [
        (10**6 + i, text, None, f"site{i}", None) for i, text in enumerate(texts)
    ]
    docs_df = read_table(spark, data_dir, "documents").union(
        create_df(spark, SCHEMA, injected_rows)
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "n_lines", "rate", "token_ids")
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        stage_df = results[name] = materialize(
            apply_stage(spark, docs_df, data_dir), name
        )
        assert name == "bpe_tokens" or stage_df.dtypes == docs_df.dtypes
        docs_df = stage_df

    def get_retained_indices(stage_name):
        return [
            doc_id - 10**6
            for (doc_id,) in collect_sorted_rows(results[stage_name], "doc_id")
            if doc_id >= 10**6
        ]

    assert get_retained_indices("quality_rules") == list(range(14))
    assert get_retained_indices("line_dedup") == [0, 1, 2]
    assert results["line_dedup"].filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert get_retained_indices("near_duplicates") == [0, 2]

    mixed_df = results["domain_mix"]
    word_counts = dict(
        mixed_df.groupBy("lang").agg(F.sum(F.size(F.split("text", r"\s+")))).collect()
    )
    for lang in ("en", "de", "fr", "es"):
        assert word_counts[lang] / sum(word_counts.values()) == pytest.approx(
            DOMAIN_WEIGHTS[lang], abs=0.06
        )
    assert collect_sorted_rows(docs_df, "doc_id", "round_trips") == [
        (doc_id, True) for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
