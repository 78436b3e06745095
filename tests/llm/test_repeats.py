"""Tests comparing substring deduplication with a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cellfolio.llm.queries import substring_dedup
from cellfolio.llm.recipe import read_table
from cellfolio.llm.repeats import remove_duplicate_substrings
from cellfolio.llm.suffix_buckets import compute_bucket_pointers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows


def brute_force_remove_repeats(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield kept_bytes, [match.span() for match in re.finditer(b"x+", removal_mask)]


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_duplicate_substrings(
        create_documents_df(spark, texts), window, **options
    ).collect()
    actual = [
        (row.kept_bytes, list(map(tuple, row.removed_spans))) for row in sorted(result)
    ]
    assert actual == list(brute_force_remove_repeats(texts, window))


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 33, 400])
def test_bucket_pointers_order_suffixes_lexicographically(depth):
    rng = random.Random(depth)
    phrases = [
        bytes(rng.choices(b"\x00a\xff", k=length)) for length in (1, 2, 30, 399, 450)
    ]
    data = b"".join(rng.choices(phrases, k=30))
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist()
    pairs = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_handles_threshold_length_repeats_and_periodic_and_long_texts(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"é{other_passage[:400]}>",
        f"©{other_passage[:400]}",
        generate_text(4, 200)[:250],
        generate_text(4, 200)[250:500],
        generate_text(4, 200),
        "a" * 400,
        "b" * 401,
        "abcdefg" * 20_000,
        f"{generate_text(5, 100)}|{generate_text(6, 100)}/{generate_text(5, 100)}",
        long_text,
        replace_random_words(long_text, 7, 300),
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("window", [1, 13])
def test_handles_small_windows_over_small_alphabet(spark, window):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark, ["z", *("".join(rng.choices("ab", k=n)) for n in range(90))], window
    )


def test_skewed_buckets_are_split_by_longer_ngrams(strained):
    passage = generate_text(0, 120)
    texts = [
        f"{generate_text(n, 30)} {passage[n : 390 + 2 * n]} {generate_text(n % 9 + 500, 9)}"
        for n in range(1, 120)
    ]
    texts += [
        *[generate_text(999, 90)] * 40,
        *(f"{n}{'abc' * (125 + n)}{n}" for n in range(60)),
    ]
    assert_matches_brute_force(strained, texts, 400, crowded_bytes=2_000)


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (1, "ghijkl"),
        (None, "mnopqr"),
        (None, "-mnop-"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "kept_bytes"
    )
    assert collect_sorted_rows(
        remove_duplicate_substrings(docs_df, 4), "doc_id", "kept_bytes", "row"
    ) == [
        (None, b"--", "mine"),
        (None, b"qr", "mine"),
        (1, b"", "mine"),
        (1, b"", "mine"),
        (1, b"ghijkl", "mine"),
    ]
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_supplied_document_digests_match_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    doc_ids, texts = zip(
        *collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = []
    for doc_id, text, (kept_bytes, spans) in zip(
        doc_ids, texts, brute_force_remove_repeats(texts, 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert collect_sorted_rows(substring_dedup(spark, data_dir)) == expected
