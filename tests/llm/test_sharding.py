"""Tests that shards are complete, balanced and ordered, with contiguous slots."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellfolio.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings


def collect_shards(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("partitions", [2, 50])
def test_shards_are_balanced_when_half_the_texts_are_identical(spark, partitions):
    texts = [
        f"{n} " * (n % 20) if n % 2 else "a popular text " * 3 for n in range(6_000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        shards = collect_shards(
            assign_shards(create_documents_df(spark, texts), 8, tolerance=0.005)
        )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(8)]
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(6_000)
    )
    assert sizes == pytest.approx(
        [sum(len(text) + 1 for text in texts) / 8] * 8, rel=0.01
    )


def test_skewed_keys_are_sorted_and_split_into_equal_shards(spark):
    keys = sorted([-(2**63), 2**63 - 1, *range(58), *(3**n for n in range(20, 40))])
    docs_df = create_df(spark, "doc_id long, text string", [(key, "é") for key in keys])
    sharded_df = assign_shards(docs_df, 4, tolerance=0, key=F.col("doc_id"))
    expected = [(key, 3, i // 20, i % 20) for i, key in enumerate(keys)]
    assert (
        collect_sorted_rows(sharded_df, "doc_id", "size", "shard", "slot") == expected
    )


def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (50, "x" * 500_000),
        *[(60, "again")] * 3,
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "shard", "slot"
    )
    sharded_rows = [
        row for rows in collect_shards(assign_shards(docs_df)).values() for row in rows
    ]
    assert sorted(row.size for row in sharded_rows) == sorted(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert len({row.shard for row in sharded_rows if row.doc_id == 60}) == 1
    assert {(row.key, row.range) for row in sharded_rows} == {("mine", "mine")}
    assert assign_shards(create_documents_df(spark, [])).collect() == []


def test_rows_are_shuffled_once_and_written_by_shard(spark, tmp_path):
    docs_df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    sharded_df = assign_shards(docs_df, 4)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)
