"""BPE pre-tokenization: split text into the ``SPLIT_PATTERN`` matches that are encoded separately.

Whether a match starts at a character depends only on a few surrounding characters, so boundaries
are computed for a whole text buffer at once, without creating a Python object per word.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellfolio.llm.arrays import TextChunk, iter_text_chunks
from cellfolio.llm.frames import text_or_empty

# The pre-tokenization regex of the 50k byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The characters with Unicode's White_Space property.
_WHITESPACE_PATTERN = (
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
# All letters, numbers and whitespace are in the first four Unicode planes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000
_SURROGATES = range(0xD800, 0xE000)
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

Splitter = Callable[[pa.Array], pa.ListArray]


def to_valid_utf8(text_column: str) -> Column:
    """Convert text to bytes, replacing invalid UTF-8 with U+FFFD and null with empty bytes."""
    return F.make_valid_utf8(text_or_empty(text_column)).cast("binary")


@cache
def word_splitter() -> Splitter:
    """Return a function that splits an array of :func:`to_valid_utf8` texts into word lists."""
    characters = pa.array(
        "" if n in _SURROGATES else chr(n) for n in range(_NUM_CLASSIFIED_CODE_POINTS)
    )
    char_classes = np.full(_NUM_CLASSIFIED_CODE_POINTS, _OTHER, np.uint8)
    char_classes[pc.indices_nonzero(pc.utf8_is_alpha(characters))] = _LETTER
    char_classes[pc.indices_nonzero(pc.utf8_is_numeric(characters))] = _NUMBER
    char_classes[
        pc.indices_nonzero(pc.match_substring_regex(characters, _WHITESPACE_PATTERN))
    ] = _SPACE

    def split_texts(texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [_pretokenize(chunk, char_classes) for chunk in iter_text_chunks(texts)]
        )

    return split_texts


def _pretokenize(chunk: TextChunk, char_classes: np.ndarray) -> pa.ListArray:
    code_points = np.frombuffer(
        chunk.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_offsets = np.append(np.flatnonzero(chunk.data & 0xC0 != 0x80), len(chunk.data))
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(char_offsets, chunk.offsets)] = True

    is_boundary = _find_word_boundaries(
        code_points, char_classes.take(code_points, mode="clip"), is_text_boundary
    )
    word_offsets = char_offsets[is_boundary].astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(chunk.data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, chunk.offsets).astype(np.int32), words
    )


def _find_word_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word, with an extra true entry at the end."""
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to that word.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary
