"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from cellfolio.llm import jaccard
from cellfolio.llm.arrays import iter_text_chunks
from cellfolio.llm.frames import materialize
from cellfolio.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from cellfolio.llm.jaccard_tiles import Similarity
from cellfolio.llm.shingles import build_token_order
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, collect_sorted_rows


def brute_force_similar_pairs(texts, similarity, count_links=False):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        width = similarity.words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [extract_shingles(text) for text in texts]
    labels, link_counts = list(range(len(shingle_sets))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if a and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
            link_counts.update((i, j))
    rows = [
        (i, len(shingles), labels[i], link_counts[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    return rows if count_links else [row[:3] for row in rows]


def generate_varied_corpus():
    rng = random.Random(0)
    unique_words = [f"n{i}" for i in range(102)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two  WORDS", "É a b", "é a b"]
    texts += [
        " ".join(unique_words[:length])
        for length in (102, 92, 82, 22, 20, 12, 11, 9, 8)
    ]
    for seed in range(25):
        text = generate_text(
            seed, rng.randrange(5, 300), vocabulary=rng.choice([4, 40, 5_000])
        )
        for step in range(rng.randrange(1, 7)):
            texts.append(
                text := replace_random_words(text, 100 * seed + step, rng.randrange(5))
            )
    texts += [
        f"{generate_text(77, 80)} {generate_text(1000 + n, n % 17)}" for n in range(60)
    ]
    texts += [
        generate_text(5000, 60_000),
        replace_random_words(generate_text(5000, 60_000), 1, 500),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings", [(Similarity(3, 90), False), (Similarity(), True)], ids=str
)
def test_clusters_and_link_counts_match_brute_force(spark, settings):
    texts = generate_varied_corpus()
    result_df = cluster_near_duplicates(create_documents_df(spark, texts), *settings)
    assert collect_sorted_rows(result_df) == brute_force_similar_pairs(texts, *settings)


def test_finds_all_links_when_bucket_spans_many_blocks(strained):
    """Cover near-duplicates, texts just below the threshold, and rare pairs across all blocks."""
    base_words = generate_text(1, 100).split()
    similarity = Similarity(1, 90)
    texts = [replace_random_words(" ".join(base_words), seed, 1) for seed in range(40)]
    for seed in range(40):
        words = random.Random(seed).sample(base_words, 84)
        texts += [" ".join(words), " ".join(words[: 83 - 9 * (seed % 2)])]
    docs_df = create_documents_df(strained, texts)
    result_df = cluster_near_duplicates(
        docs_df, similarity, count_links=True, block_shingles=500
    )
    assert collect_sorted_rows(result_df) == brute_force_similar_pairs(
        texts, similarity, count_links=True
    )


def test_duplicate_texts_and_rows_count_as_links(spark):
    text = generate_text(1, 200)
    near_duplicate = replace_random_words(generate_text(1, 200), 1, 1)
    rows = [
        (7, text),
        (7, text),
        (8, text),
        (9, near_duplicate),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "n_links", "copies"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df, count_links=True), "doc_id", "n_links"
    ) == [
        *((doc_id, 0) for doc_id in (None, 3, 4)),
        *((doc_id, 3) for doc_id in (7, 7, 8, 9)),
    ]


def test_extends_prefixes_only_to_reduce_candidates(spark):
    """At 90%, sets of size 100 have prefix length 11. Set 1 has a true match, set 2 has two false
    positives and set 4 only one. The token that would prune the false positive of set 3 is too
    frequent to probe."""
    postings = [(token, 1, 100, token, 1, 1) for token in range(23)]
    postings += [(20, 2, 100, 4, 1, 2), (21, 2, 100, 5, 1, 0), (40, 4, 100, 4, 1, 4)]
    postings += [(30, 3, 100, 4, 1, 3), (31, 3, 100, 11, 5_000, 0)]
    schema = "token long, id long, size long, place int, others long, home long"
    postings_df = create_df(spark, schema, postings).selectExpr("*", "size AS smallest")
    prefixes_df = jaccard._adapt_prefixes(postings_df, 90)
    assert collect_sorted_rows(prefixes_df.groupBy("id", "matches").count()) == [
        (1, 1, 11),
        (2, 2, 2),
        (3, 1, 1),
    ]


def test_prunes_sets_with_too_few_matches_in_longest_prefix(spark):
    """At 90%, a set of size 100 shares 12 of its first 22 tokens with any similar set."""
    postings = [(1, 100, position, 0) for position in range(10, 22)]
    postings += [(2, 100, position, 0) for position in range(11, 23)]
    postings += [(3, 1, 0, 0)]
    postings_df = create_df(spark, "id long, size long, place int, home long", postings)
    filtered_df = jaccard._filter_candidate_postings(
        postings_df.selectExpr("*", "1L AS smallest"), 90
    )
    assert collect_sorted_rows(filtered_df.groupBy("id").count()) == [(1, 12), (3, 1)]


def test_positional_filter_prunes_postings_before_cost_estimation(spark):
    """Two similar sets of size 100 share 95 tokens, so 12 of those are among the first 17."""
    postings_df = spark.range(22).selectExpr(
        "id AS place", "1L AS id", "100L AS size", "0L AS home", "100L AS smallest"
    )
    filtered_df = jaccard._filter_candidate_postings(postings_df, 90)
    assert collect_sorted_rows(filtered_df, "place") == [
        (position,) for position in range(17)
    ]


def test_truncates_prefix_at_last_usable_token(spark):
    """Candidates can require at most 12 matches for a set of 200 shingles, and 28 for 202."""
    texts = [" ".join(map(str, range(size))).encode() for size in (0, 1, 200, 202)]
    token_order = build_token_order(create_df(spark, "bytes binary", zip(texts)), 1)
    [chunk] = iter_text_chunks(pa.array(texts))
    prefixes = jaccard._profile_shingle_sets(chunk, Similarity(1, 90), token_order)[
        "prefix"
    ]
    assert prefixes.value_lengths().to_pylist() == [0, 1, 20 + 12, 20 + 28]


def test_generates_pairs_from_posting_lists_shortened_by_pruning(spark):
    """Each posting list had 40 sets before pruning. Sets 1 and 2 share the two required tokens and
    set 3 only one, while the 17 sets with ids from 10 are still too many for pair generation.
    """
    postings = [(7, 1, 0), (8, 1, 1), (7, 2, 0), (8, 2, 1), (7, 3, 0), (6, 4, 0)]
    postings += [(9, set_id, 0) for set_id in range(10, 27)]
    postings_df = create_df(
        spark, "token long, id long, place int", postings
    ).selectExpr(
        "*",
        "100L AS size",
        "2 AS matches",
        "0L AS home",
        "39L AS others",
        "100L AS smallest",
    )
    assert collect_sorted_rows(
        jaccard._assign_candidate_buckets(postings_df, 90), "id", "homes"
    ) == [
        *((set_id, [1]) for set_id in (1, 2)),
        *((set_id, [10]) for set_id in range(10, 27)),
    ]


def test_prefixes_are_scanned_twice_and_frequent_postings_not_broadcast(spark):
    """Each set has 50 unique tokens and one frequent token shared by all sets."""
    rare_tokens_expr = (
        "transform(sequence(1, 50), n -> shiftrightunsigned(xxhash64(id, n), 8))"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    profiles_df = session.range(2_000).selectExpr(
        "id",
        "100L AS size",
        "unhex(hex(id)) AS digest",
        f"array_append({rare_tokens_expr}, -1L) AS prefix",
    )
    postings_df = jaccard._find_shared_postings(materialize(profiles_df, "profiles"))
    plan = get_executed_plan(postings_df)
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan
    assert (
        collect_sorted_rows(postings_df, "token", "home", "others")
        == [(-1, 0, 1_999)] * 2_000
    )


def test_pair_generation_reuses_shuffle_of_short_posting_lists(strained):
    schema = (
        "token long, id long, size long, place int, matches int, home long, others long"
    )
    postings_df = create_df(
        strained, schema, [(7, set_id, 100, 0, 1, 1, 1) for set_id in (1, 2)]
    )
    materialized_df = materialize(
        postings_df.selectExpr("*", "size AS smallest"), "postings"
    )
    assert "ReusedExchange" in get_executed_plan(
        jaccard._assign_candidate_buckets(materialized_df, 90)
    )


def test_clusters_templated_pages_with_edge_cases_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(1, 120)} {generate_text(100 + n, n // 2)}"
            for n in range(50)
        ),
    ]
    rows = [*enumerate(texts), *enumerate(texts[:20]), (None, texts[10]), (None, None)]
    expected = brute_force_similar_pairs(texts, Similarity(3, 90))
    null_id_rows = [(None, 0, None), (None, expected[10][1], None)]
    result_df = cluster_near_duplicates(
        create_df(spark, "doc_id long, text string", rows), Similarity(3, 90)
    )
    assert collect_sorted_rows(result_df) == null_id_rows + sorted(
        expected + expected[:20]
    )


def test_keeps_one_row_per_cluster_with_edge_case_inputs(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (7, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "copy") == [
        (doc_id, "mine") for doc_id in (None, 3, 4, 7)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_near_duplicates(
            create_documents_df(spark, []), count_links=True
        ).collect()
        == []
    )
