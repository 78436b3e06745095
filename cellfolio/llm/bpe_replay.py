"""Vectorized application of BPE merges to a batch of words.

Words are concatenated into one linked list of tokens. An inverted index maps each merge rank to the
positions of the adjacent pairs it applies to. Merges are applied in rank order, each at all of its
positions in one step, and only the pairs next to those positions are reindexed.
"""

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from cellfolio.llm.arrays import lengths_to_offsets

# Sentinel rank for unmergeable pairs; also marks word separators and positions consumed by a merge.
_NO_RANK = np.iinfo(np.int32).max

PairTable = tuple[np.ndarray, np.ndarray]


def build_pair_table(ranks: Mapping[bytes, int]) -> PairTable:
    """Return sorted keys for all mergeable token pairs, and the rank of each merged token."""
    pairs = {_NO_RANK << 32 | _NO_RANK: _NO_RANK}
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                pairs[ranks[token[:split_at]] << 32 | ranks[token[split_at:]]] = rank
    keys = sorted(pairs)
    return np.array(keys, np.int64), np.array([pairs[key] for key in keys], np.int32)


def replay_merges(
    words: Sequence[bytes], ranks: Mapping[bytes, int], pairs: PairTable
) -> pa.ListArray:
    """Return the token IDs of each word. A word already in the vocabulary maps to a single token."""
    word_ranks = np.array([ranks.get(word, _NO_RANK) for word in words], np.int32)
    merge_inputs = [
        word if rank == _NO_RANK else b"."
        for word, rank in zip(words, word_ranks.tolist())
    ]
    separators = lengths_to_offsets([len(word) + 1 for word in merge_inputs])
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    tokens = byte_ranks[np.frombuffer(b".".join([b"", *merge_inputs, b""]), np.uint8)]
    tokens[separators] = _NO_RANK
    tokens[separators[:-1][word_ranks != _NO_RANK] + 1] = word_ranks[
        word_ranks != _NO_RANK
    ]

    _MergeReplayer(tokens, separators, pairs).run()
    positions = np.flatnonzero(tokens != _NO_RANK)
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, separators).astype(np.int32), tokens[positions]
    )


class _MergeReplayer:
    """Merges ``tokens`` in place. Stale index entries are skipped rather than removed."""

    def __init__(self, tokens: np.ndarray, separators: np.ndarray, pairs: PairTable):
        self.tokens = tokens
        self.gaps = separators
        self.pairs = pairs
        indices = np.arange(len(tokens), dtype=np.int32)
        self.before, self.after = indices - 1, indices + 1
        self.pair_ranks = np.full(len(tokens), _NO_RANK, np.int32)
        self.positions: dict[int, bytearray] = {}
        self.waiting: list[int] = []
        for chunk in np.array_split(indices[:-1], len(tokens) // 200_000 + 1):
            self._index(chunk)

    def run(self) -> None:
        """Apply the lowest-rank pending merge until the heap is empty."""
        while self.waiting:
            rank = heappop(self.waiting)
            left_pos = np.sort(np.frombuffer(self.positions.pop(rank), np.int32))
            left_pos = left_pos[
                (self.pair_ranks[left_pos] == rank) & _is_run_start(left_pos)
            ]
            if len(left_pos):
                self._merge(self._due(left_pos, rank), rank)

    def _due(self, left_pos: np.ndarray, rank: int) -> np.ndarray:
        """Select positions that can merge in one step with the same result as left-to-right order."""
        is_first_in_word = _is_run_start(np.searchsorted(self.gaps, left_pos))
        if is_first_in_word.all():
            return left_pos
        right_pos = self.after[left_pos]
        merged = np.array([rank])
        adjacent_tokens = (
            self.tokens[self.before[left_pos]],
            self.tokens[self.after[right_pos]],
        )
        new_pairs = (
            (adjacent_tokens[0], merged),
            (merged, adjacent_tokens[1]),
            (merged, merged),
        )
        if any(self._rank_of(*pair).min() < rank for pair in new_pairs):
            # This enables a lower-rank merge, which must run before the word's remaining positions.
            self._index(left_pos[~is_first_in_word])
            return left_pos[is_first_in_word]
        # When pairs overlap, as in "aaaa", merge every other one.
        indices = np.arange(len(left_pos))
        overlaps = np.append(False, left_pos[1:] == right_pos[:-1])
        return left_pos[(indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0]

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self.after[left_pos]
        self.tokens[left_pos] = rank
        self.tokens[right_pos] = self.pair_ranks[right_pos] = _NO_RANK
        self.after[left_pos] = next_pos = self.after[right_pos]
        self.before[next_pos] = left_pos
        self._index(np.concatenate([self.before[left_pos], left_pos]))

    def _index(self, left_pos: np.ndarray) -> None:
        ranks = self._rank_of(self.tokens[left_pos], self.tokens[self.after[left_pos]])
        self.pair_ranks[left_pos] = ranks
        order = np.argsort(ranks)
        position_buffer = left_pos[order].data
        ranks = ranks[order]
        starts = np.flatnonzero(_is_run_start(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(left_pos)]
        ):
            if rank in self.positions:
                self.positions[rank] += position_buffer[start:end]
            elif rank != _NO_RANK:
                self.positions[rank] = bytearray(position_buffer[start:end])
                heappush(self.waiting, rank)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self.pairs
        lookup_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(keys, lookup_keys)
        return np.where(keys[indices] == lookup_keys, ranks[indices], _NO_RANK)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
