"""Text processing on flat NumPy buffers, chunked to bound memory usage per task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 18
# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextChunk(NamedTuple):
    """Consecutive ``rows`` of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice


class WordSpans(NamedTuple):
    """The byte range and text index of each word, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def iter_text_chunks(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Yield whole values in chunks of up to ``chunk_bytes``; a larger value gets its own chunk."""
    if not len(values):
        return
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(values):
        end_within_limit = (
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1
        )
        end = max(int(end_within_limit), start + 1)
        bounds = offsets[start : end + 1]
        yield TextChunk(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], slice(start, end)
        )
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.Array]:
    """Rebatch binary values into arrays of about ``block_bytes``, regardless of input batch size."""
    parts, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_text_chunks(batch):
            parts.append(batch[chunk.rows])
            buffered_bytes += chunk.data.nbytes + chunk.offsets.nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_arrays(parts)
                parts, buffered_bytes = [], 0
    if parts:
        yield pa.concat_arrays(parts)


def release_memory() -> None:
    """Return freed memory to the OS; a reused Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_text_udf(
    chunk_fn: Callable[[TextChunk], Mapping[str, np.ndarray | pa.Array]], schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps non-null bytes to a struct of the ``chunk_fn`` outputs."""

    def process_batch(values: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(dict(chunk_fn(chunk))) for chunk in iter_text_chunks(values)
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    return F.arrow_udf(process_batch, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], block_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, block_counts) - positions
    blocks = (
        sliding_uint64(data)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    )[offsets[1:] - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + (data - ord("A") < 26).view(np.uint8) * 32


def split_words(chunk: TextChunk) -> WordSpans:
    """Split each text into words on ASCII whitespace (space, and tab through carriage return)."""
    is_word_byte = (chunk.data != ord(" ")) & (chunk.data - ord("\t") > 4)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[chunk.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    counts = np.diff(np.searchsorted(starts, chunk.offsets))
    return WordSpans(starts, ends, np.repeat(np.arange(len(counts)), counts), counts)
