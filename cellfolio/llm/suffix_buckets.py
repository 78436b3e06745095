"""Suffix sorting to a given depth by bucket-pointer refinement (Schuermann and Stoye, 2007).

A bucket is a range of the suffix array whose suffixes share the prefix compared so far, and a
suffix's bucket pointer is the start index of its bucket. The initial buckets group equal q-grams.
A bucket is refined by sorting its suffixes on the pointers of the suffixes at later offsets. The
updated pointers become the sort keys of the next round, so the depth multiplies each round and no
byte is compared twice. Singleton buckets are fully sorted and are skipped in later rounds.
"""

import numpy as np

from cellfolio.llm.arrays import sliding_uint64


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket start index in the suffix array sorted to ``depth`` bytes.

    For suffixes of at least ``depth`` bytes, pointers compare exactly as those prefixes do.
    """
    pointers = np.zeros(len(data) + depth, np.uint64)
    gram_size = min(8, depth)
    qgrams = sliding_uint64(data).byteswap() >> (64 - 8 * gram_size)
    indices = np.arange(len(data))
    _refine_buckets(pointers, indices, indices, qgrams, gram_size, depth)
    return pointers[: len(data)].view(np.int64)


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
    prefix_len: int,
    depth: int,
) -> None:
    """Sort suffixes into ``positions`` by keys covering ``prefix_len`` bytes, recursing on ties."""
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    keys = np.maximum.accumulate(positions * is_boundary[:-1]).view(np.uint64)
    pointers[suffixes] = keys

    tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    if prefix_len == depth or not len(tied_idx):
        return
    suffixes = suffixes[tied_idx]
    positions = positions[tied_idx]
    keys = keys[tied_idx]
    # Each key starts with the suffix's own pointer, so one sort refines all buckets in place.
    pointer_bits = len(pointers).bit_length()
    offsets = sorted(
        {
            min(step * prefix_len, depth - prefix_len)
            for step in range(1, 64 // pointer_bits)
        }
    )
    for offset in offsets:
        keys = keys << pointer_bits | pointers[offset:][suffixes]
    _refine_buckets(
        pointers, suffixes, positions, keys, offsets[-1] + prefix_len, depth
    )
