"""Small synthetic corpora and edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "naïve café ΑΒΓ İK 数据 🙂🙂\x00 end next\x1cline",
    "\n\nlines\n\n\nlines\n",
]
INTERNAL_COLUMN_NAMES = (
    "row key range lines numbers found copy id bytes size words label score _salt a.b"
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words with words unique to the seed."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"x{seed}y{i}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or ``extra_names``."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES.split(), *extra_names]
        ),
    )
