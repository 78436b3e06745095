"""Test boilerplate line removal by distinct site count, including the exact threshold."""

from pyspark.sql import functions as F

from cellfolio.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id long, source string, text string"
PAGES = [
    (1, "a", "menu\nfirst\n\nlocal\nmenu"),
    (2, "a", "local\nsecond\npair"),
    (3, "b", " menu\r\n\npair"),
    (4, None, "menu"),
    (5, "c", None),
    (6, "c", ""),
    (7, "d", "\nMenu\n"),
]


def test_removes_lines_that_reach_min_sites(spark):
    cleaned_df = remove_boilerplate(create_df(spark, SCHEMA, PAGES), min_sites=3)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == [
        (1, "first\n\nlocal", 5, 2),
        (2, "local\nsecond\npair", 3, 0),
        (3, "\npair", 3, 1),
        (4, "", 1, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
        (7, "\nMenu\n", 3, 0),
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        create_df(spark, SCHEMA, PAGES[:4]), min_sites=3, keep_first=True
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "n_removed_lines") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_threshold_is_exact_despite_approximate_sketches(strained):
    """Line ``n`` appears on ``n`` sites, with counts far below, near and far above 3,000."""
    site_counts = F.lit([100, *range(2_990, 3_010), 6_000])
    text = F.array_join(
        F.filter(site_counts, lambda n: n > F.col("id")).cast("array<string>"), "\n"
    )
    docs_df = strained.range(6_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("source"), text.alias("text")
    )
    first_doc = (
        remove_boilerplate(docs_df, min_sites=3_000).filter("doc_id = 0").first()
    )
    assert first_doc.text.split("\n") == [str(n) for n in (100, *range(2_990, 3_000))]


def test_handles_edge_case_inputs(spark):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(50_000))
    rows = [
        (None, "a", "menu\nx"),
        (None, "b", "y\nmenu"),
        *[(1, "a", "z\nmenu")] * 2,
        (1, "a", long_text),
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(create_df(spark, SCHEMA, rows), "n_lines"), min_sites=2
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "lines") == [
        (None, "x", "mine"),
        (None, "y", "mine"),
        (1, long_text.replace("\nmenu", ""), "mine"),
        *[(1, "z", "mine")] * 2,
    ]
    assert remove_boilerplate(create_df(spark, SCHEMA, [])).collect() == []
