"""Test quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cellfolio.llm.quality import apply_quality_rules
from cellfolio.llm.queries import quality_rules
from cellfolio.llm.recipe import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words dup_line_chars dup_5gram_chars "
    "dup_7gram_chars dup_10gram_chars"
).split()


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")

    def get_duplicate_ngram_words(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
        return [words[position] for position in positions]

    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if WORD_PATTERN.search(line) and line in lines[:i]
    ]
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(duplicate_lines),
        len(get_duplicate_ngram_words(3)),
        len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines)))),
        *(len("".join(get_duplicate_ngram_words(n))) for n in (5, 7, 10)),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "é ",
        "\n",
        "a\t",
        "long-word-of-many-bytes ",
        "#",
        "🙂 ",
        "\r\n",
        "<|> ",
    ]
    texts = ["".join(rng.choices(fragments[: 2 + n % 9], k=n)) for n in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 120_000, 30),
        "x" * 400_000,
    ]
    actual = collect_sorted_rows(
        apply_quality_rules(create_documents_df(spark, texts)),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_rule_outcomes_and_threshold_boundaries(spark):
    def make_repeated_trigram_text(n_filler_words):
        return " ".join(
            [
                *(f"a b c u{n}" for n in range(10)),
                *(f"v{n}" for n in range(n_filler_words)),
            ]
        )

    texts = [
        generate_text(1, 50),
        generate_text(1, 49),
        make_repeated_trigram_text(20),
        make_repeated_trigram_text(19),
        f"{generate_text(2, 24)} {generate_text(3, 52)} {generate_text(2, 24)}",
        "\n".join(
            [
                generate_text(4, 60),
                *["a-very-long-menu-entry"] * 2,
                *(["x" * 200, "y"] * 2),
            ]
        ),
        generate_text(5, 60).replace(" ", " | "),
        None,
    ]
    result_df = apply_quality_rules(create_documents_df(spark, texts))
    assert collect_sorted_rows(
        result_df, "doc_id", "base_failed", "kept", "broken_rules"
    ) == [
        (0, False, True, ""),
        (1, True, False, "too_short"),
        (2, False, True, ""),
        (3, True, False, "repeated_words"),
        (4, False, False, "repeated_5grams,repeated_7grams,repeated_10grams"),
        (5, False, False, "repeated_lines"),
        (6, False, False, "symbols"),
        (7, True, False, "too_short"),
    ]


def test_handles_edge_case_inputs(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(None, "a b"), (1, "c"), (1, "c")]
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "N_WORDS", "kept")
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "kept", "`a.b`") == [
        (None, 2, False, "mine"),
        *[(1, 1, False, "mine")] * 2,
    ]
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_rejects_low_quality_and_keeps_high_quality_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labelled_df = quality_rules(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.99
