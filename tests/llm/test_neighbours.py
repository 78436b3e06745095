"""Test inner product search against brute force."""

import numpy as np
import pytest

from cellfolio.llm import neighbours
from cellfolio.llm.neighbours import build_index, search
from cellfolio.llm.queries import nearest_embeddings
from cellfolio.llm.recipe import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(result_df, vectors, k=20):
    """Validate ranks and scores, then return recall@k. Ids are indices into ``vectors``."""
    rows = collect_sorted_rows(result_df)
    vectors = np.array(vectors, np.float64)
    hits = 0
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        _, _, neighbour_ids, scores = zip(*rows[i * k : (i + 1) * k])
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        assert scores == pytest.approx(exact_scores[list(neighbour_ids)], rel=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(neighbour_ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / len(rows)


def test_recall_on_supplied_embeddings(spark):
    data_dir = get_data_dir("sf0.1")
    _, vectors = zip(
        *collect_sorted_rows(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert (
        validate_and_compute_recall(nearest_embeddings(spark, data_dir), vectors)
        >= 0.98
    )


@pytest.mark.parametrize("dimension", [3, 100])
def test_recall_across_blocks_with_varying_norms_and_nonzero_mean(strained, dimension):
    rng = np.random.default_rng(dimension)
    vectors = (
        (rng.normal(size=(3_000, dimension)) + 2) * rng.lognormal(size=(3_000, 1))
    ).astype("f4")
    embeddings_df = create_df(strained, SCHEMA, enumerate(vectors.tolist()))
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        block_values=120 * dimension,
    )
    assert validate_and_compute_recall(result_df, vectors) >= 0.98


def test_quantized_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20_000, 64))
    rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    codes, scale, error = neighbours._quantize(
        vectors, np.zeros(64), rotation
    ).flatten()
    signs = (
        np.unpackbits(np.frombuffer(b"".join(codes.to_pylist()), np.uint8)).reshape(
            -1, 64
        )
        * 2.0
        - 1
    )
    z_scores = (
        signs @ rotation[0] * scale.to_numpy() - vectors[:, 0]
    ) / error.to_numpy()
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.05)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (-20, [-1.0, 3.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "vector", "rank"
    )
    assert collect_sorted_rows(
        search(build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"))
    ) == [
        (-20, 1, 5, 1.0),
        (-20, 2, 0, -1.0),
        (-20, 3, 3, -5.0),
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, -20, -1.0),
    ]


def test_duplicates_rank_by_id_and_empty_input_returns_no_rows(spark):
    duplicates_df = create_df(
        spark, SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    result_df = search(
        build_index(duplicates_df), duplicates_df.filter("vec_id = 1"), k=3
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]
    empty_df = create_df(spark, SCHEMA, [])
    assert search(build_index(empty_df), empty_df).collect() == []
