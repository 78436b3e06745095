"""Precomputed token IDs for frequent words in a corpus, so that each is encoded only once."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.arrays import rebatch_by_bytes, release_memory
from cellfolio.llm.bpe_replay import build_pair_table, replay_merges
from cellfolio.llm.bpe_words import to_valid_utf8, word_splitter
from cellfolio.llm.frames import materialize, limit_arrow_batch_size

TEXT_BYTES_PER_BLOCK = 8_000_000

_WORD_BYTES_PER_REPLAY = 2_000_000
_MAX_WORD_BYTES = 32
_BUCKETS_PER_DOUBLING = 8

Batches = Iterator[pa.RecordBatch]


class Lexicon(NamedTuple):
    """Distinct words and their token IDs."""

    words: pa.Array
    token_ids: pa.ListArray


def build_lexicon(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    max_words: int = 500_000,
    text_column: str = "text",
) -> Lexicon:
    """Count words across all documents, and encode the most frequent ones on the executors.

    Words that occur once or exceed 32 bytes are encoded later by the task that reads them. Words of
    equal frequency are included or excluded together. Null text, empty text and empty input yield
    no words.

    Args:
        max_words: maximum lexicon size, at up to 168 bytes per word. Does not affect token IDs.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    broadcast_tables = spark.sparkContext.broadcast(
        (dict(ranks), build_pair_table(ranks))
    )

    def encode_partition(batches: Batches) -> Batches:
        for words in rebatch_by_bytes(
            (batch["word"] for batch in batches), _WORD_BYTES_PER_REPLAY
        ):
            token_ids = replay_merges(words.to_pylist(), *broadcast_tables.value)
            yield pa.record_batch({"word": words, "ids": token_ids})
        release_memory()

    repeated_words = materialize(
        _find_repeated_words(documents, text_column), "recurring-words"
    )
    top_words = repeated_words.filter(
        F.col("band") >= _find_cutoff_bucket(repeated_words, max_words)
    )
    table = (
        top_words.select("word")
        .mapInArrow(encode_partition, "word binary, ids array<int>")
        .toArrow()
    )
    token_ids = table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return Lexicon(table["word"].combine_chunks().cast(pa.binary()), token_ids)


def _find_repeated_words(documents: DataFrame, text_column: str) -> DataFrame:
    """Return each short, repeated ``word`` with its log-scale frequency bucket as ``band``."""
    pretokenize = word_splitter()

    def count_words(batches: Batches) -> Batches:
        for block in rebatch_by_bytes(
            (batch["bytes"] for batch in batches), TEXT_BYTES_PER_BLOCK
        ):
            yield pa.record_batch(
                pc.value_counts(pretokenize(block).values).flatten(), ["word", "n"]
            )
        release_memory()

    return (
        documents.select(to_valid_utf8(text_column).alias("bytes"))
        .mapInArrow(count_words, "word binary, n long")
        .filter(F.length("word") <= _MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 1)
        .select("word", F.floor(_BUCKETS_PER_DOUBLING * F.log2("n")).alias("band"))
    )


def _find_cutoff_bucket(words: DataFrame, max_words: int) -> int:
    """Return the cutoff bucket that keeps at most ``max_words``; 64-bit counts span 505 buckets."""
    total_words = 0
    for bucket, size in sorted(words.groupBy("band").count().collect(), reverse=True):
        if (total_words := total_words + size) > max_words:
            return bucket + 1
    return 0
