"""Test license scanning on known notices, and the containment join against brute force."""

import random
from itertools import pairwise

import pytest

from cellfolio.llm.licenses import find_license_blocks, scan_licenses
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def test_detects_license_phrases_and_notices(spark):
    texts = [
        None,
        "",
        "MIT License, or CC-BY; the mit_license.",
        "Licensed under CC BY-NC 4.0.",
        "# Permission is hereby granted, free of charge, to any one obtaining\n"
        "# a copy of this software and associated documentation files",
        "All rights.\nReserved seats; mİt license, submit license, cc by, apache",
        "See the GNU Lesser General Public License.",
        f"{generate_text(1, 100_000)} gnu general\npublic license",
    ]
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, texts))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 8, 3, 0, 6, "cc-by,mit", "cc-by,mit", 0.0),
        (3, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        (4, 20, 0, None, None, "", "mit", 17 / 19),
        (5, 10, 0, None, None, "", "", 0.0),
        (6, 7, 0, None, None, "", "lgpl", 1.0),
        (7, 100_004, 1, 100_000, 100_000, "gpl", "gpl", 0.0),
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = {
        generate_text(seed, 3 + 2 * seed, vocabulary=6): f"t{seed}"
        for seed in range(1, 9)
    }
    doc_blocks = [
        [generate_text(100 * n + k, rng.randrange(1, 60), 6) for k in range(3)]
        for n in range(1, 60)
    ]
    expected = []
    for doc_id, blocks in enumerate(doc_blocks):
        for block_index, block in enumerate(blocks):
            for template, label in templates.items():
                template_bigrams = set(pairwise(template.split()))
                overlap = len(template_bigrams & set(pairwise(block.split())))
                if 100 * overlap >= percent * len(template_bigrams):
                    expected.append(
                        (doc_id, block_index, label, overlap / len(template_bigrams))
                    )
    matches_df = find_license_blocks(
        create_documents_df(spark, map("\n\n".join, doc_blocks)), templates, percent
    )
    assert (
        expected
        and collect_sorted_rows(matches_df, "doc_id", "block", "label", "containment")
        == expected
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, "All rights reserved."),
        (None, "none"),
        *[(1, "All rights reserved")] * 2,
        (1, ""),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_df(spark, "doc_id long, text string", rows), "labels"
        )
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "labels") == [
        (None, ""),
        (None, "all-rights-reserved"),
        (1, ""),
        *[(1, "all-rights-reserved")] * 2,
    ]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
