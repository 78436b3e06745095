"""Encode word shingles as 64-bit tokens whose values define a global order, rarest first.

Prefix filtering is exact under any order and fast when rare shingles come first. Exact frequencies
would require shuffling every shingle, so the corpus is instead counted in two fixed-size tables,
indexed by shingle hash and word hash. A token's top byte is its rank: shingles with counts well
above the collision noise sort last, by count, and the rest sort by the frequency of their words.
The remaining 56 bits identify the shingle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.arrays import (
    GOLDEN_GAMMA,
    TextChunk,
    iter_text_chunks,
    hash_spans,
    lower_ascii,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_SHINGLE_COUNTERS = 1 << 20
_WORD_COUNTERS = 1 << 18
_COUNTER_SLICES = 160
# Ranks at or above this value are reserved for frequent shingles.
_FIRST_FREQUENT_RANK = 216
_LEAST_FREQUENT_COUNT = 16


def build_token_order(texts: DataFrame, width: int) -> Broadcast:
    """Build and broadcast the rank tables (a fixed 1.25 MB) in one pass over a ``bytes`` column."""
    schema = "slice int, counts binary"
    partial_counts = texts.select("bytes").mapInArrow(
        partial(_count_frequencies, width=width), schema
    )
    totals = np.zeros(_SHINGLE_COUNTERS + _WORD_COUNTERS, np.float32)
    for row in (
        partial_counts.repartition("slice")
        .mapInArrow(_sum_counter_slices, schema)
        .collect()
    ):
        totals.reshape(_COUNTER_SLICES, -1)[row.slice] = np.frombuffer(
            row.counts, np.float32
        )

    shingle_counts, word_counts = np.split(totals, [_SHINGLE_COUNTERS])
    noise_floor = np.median(shingle_counts)
    excess = (shingle_counts - noise_floor) / (
        4 * np.sqrt(noise_floor) + _LEAST_FREQUENT_COUNT
    )
    frequent_ranks = np.minimum(
        _FIRST_FREQUENT_RANK + np.log2(np.maximum(excess, 1)), 255
    )
    shingle_ranks = np.where(excess >= 1, frequent_ranks, 0).astype(np.uint8)
    word_ranks = np.minimum(
        5 * np.log2(1 + word_counts), _FIRST_FREQUENT_RANK - 1
    ).astype(np.uint8)
    return texts.sparkSession.sparkContext.broadcast((shingle_ranks, word_ranks))


def is_frequent(token: Column | str) -> Column:
    """Check if a token is frequent. Any other is at most about a millionth of all shingles."""
    return F.shiftrightunsigned(token, 56) >= _FIRST_FREQUENT_RANK


def build_token_sets(
    texts: TextChunk, width: int, order: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    """Return each text's distinct tokens, sorted in the global order."""
    shingle_ranks, word_ranks = order
    word_hashes, starts, shingle_hashes, counts = _hash_shingles(texts, width)
    rank_sums = lengths_to_offsets(
        word_ranks[_counter_index(word_hashes, _WORD_COUNTERS)]
    )
    mean_word_ranks = (rank_sums[width:][starts] - rank_sums[starts]) // width
    ranks = np.maximum(
        shingle_ranks[_counter_index(shingle_hashes, _SHINGLE_COUNTERS)],
        mean_word_ranks,
    )
    tokens = ranks.view(np.uint64) << 56 | shingle_hashes >> 8

    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[bounds] = True
    first_idx = np.flatnonzero(is_first)
    distinct, bounds = (
        tokens[first_idx[:-1]],
        np.searchsorted(first_idx, bounds).tolist(),
    )
    return [distinct[start:end] for start, end in zip(bounds, bounds[1:])]


def _hash_shingles(texts: TextChunk, width: int) -> tuple[np.ndarray, ...]:
    """Return word hashes, shingle offsets into them, shingle hashes and shingle counts per text.

    Texts are zero-padded, so a text with at least one but under ``width`` words yields one shingle.
    """
    words = split_words(texts)
    text_offsets = lengths_to_offsets(words.counts + width)
    word_hashes = np.zeros(text_offsets[-1], np.uint64)
    lowercased = lower_ascii(texts.data)
    word_hashes[concat_ranges(text_offsets[:-1], words.counts)] = hash_spans(
        lowercased, words.starts, words.ends
    )
    rolling_hashes = word_hashes
    for offset in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(text_offsets[:-1], counts)
    return word_hashes, starts, mix64(rolling_hashes[starts]), counts


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)


def _count_frequencies(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SHINGLE_COUNTERS + _WORD_COUNTERS, np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["bytes"]):
            word_hashes, _, shingle_hashes, _ = _hash_shingles(texts, width)
            np.add.at(counts, _counter_index(shingle_hashes, _SHINGLE_COUNTERS), 1)
            np.add.at(
                counts[_SHINGLE_COUNTERS:],
                _counter_index(word_hashes, _WORD_COUNTERS),
                1,
            )
    if counts.any():
        yield _slices_to_record_batch(
            dict(enumerate(counts.reshape(_COUNTER_SLICES, -1)))
        )


def _sum_counter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for index, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            partial_counts = np.frombuffer(counts.as_buffer(), np.float32).astype(
                np.int64
            )
            totals[index] = totals.get(index, 0) + partial_counts
    yield _slices_to_record_batch(totals)


def _slices_to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [counts.astype(np.float32).tobytes() for counts in slices.values()]
    return pa.record_batch(
        {
            "slice": pa.array(list(slices), pa.int32()),
            "counts": pa.array(packed, pa.binary()),
        }
    )
