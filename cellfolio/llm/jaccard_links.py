"""Count each document's links in the Jaccard join without materializing the pairs.

Unlike clustering, counting needs every candidate pair, so all blocks of a bucket (``home``) are
compared with each other. A pair is counted only in the first bucket that its documents share, and
each tile returns one partial sum per document.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.jaccard_tiles import (
    Similarity,
    assign_block,
    replicate_to_tiles,
    read_tiles,
    explode_to_buckets,
    count_overlaps_with_earlier,
)


class _TileMember(NamedTuple):
    """A shingle set in a tile, with its row count and its buckets that precede the current one."""

    tile: int
    id: int
    side: int
    copies: int
    earlier_homes: list[int]
    tokens: np.ndarray


def count_similar_documents(
    candidates: DataFrame, similarity: Similarity, order: Broadcast, block_shingles: int
) -> DataFrame:
    """Return each ``id`` that has similar sets, with the sum of their ``copies`` as ``partners``.

    ``candidates`` is a materialized table of ``id``, ``bytes``, ``homes``, ``size`` and ``copies``.
    """
    bucket_members, _ = explode_to_buckets(candidates, block_shingles)
    n_blocks = F.coalesce("blocks", F.lit(1))
    earlier_buckets = F.filter("homes", lambda bucket: bucket < F.col("home")).alias(
        "earlier_homes"
    )
    return (
        replicate_to_tiles(bucket_members, assign_block(n_blocks), n_blocks)
        .select("tile", "id", "side", "copies", earlier_buckets, "bytes")
        .repartition("tile")
        .sortWithinPartitions("tile", "id", "bytes")
        .mapInArrow(
            partial(_count_links_in_tiles, similarity=similarity, order=order),
            "id long, n long",
        )
        .groupBy("id")
        .agg(F.sum("n").alias("partners"))
    )


def _count_links_in_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, order: Broadcast
) -> Iterator[pa.RecordBatch]:
    for tile in read_tiles(batches, _TileMember, similarity, order):
        members = {member.id: member for member in tile}
        counts = _count_member_links(list(members.values()), similarity.percent)
        if counts.any():
            yield pa.record_batch({"id": list(members), "n": counts}).filter(counts > 0)


def _count_member_links(members: Sequence[_TileMember], percent: int) -> np.ndarray:
    _, _, sides, copies, earlier_buckets, token_sets = zip(*members)
    sides = np.array(sides)
    copies = np.array(copies)
    sizes = np.array([len(tokens) for tokens in token_sets])
    diffs, diff_sizes = _flatten_with_lengths(_diff_from_majority(token_sets))
    overlaps = zip(
        count_overlaps_with_earlier(diffs, diff_sizes),
        count_overlaps_with_earlier(*_flatten_with_lengths(earlier_buckets)),
    )

    counts = np.zeros(len(members), np.int64)
    for (probe, diff_overlaps), (_, bucket_overlaps) in overlaps:
        hamming_distances = diff_sizes[:probe] + diff_sizes[probe] - 2 * diff_overlaps
        union_sizes = (sizes[:probe] + sizes[probe] + hamming_distances) // 2
        linked = np.flatnonzero(
            (100 * (union_sizes - hamming_distances) >= percent * union_sizes)
            & (bucket_overlaps == 0)
            & ((sides[:probe] != sides[probe]) | (sides[probe] == 2))
        )
        counts[probe] += copies[linked].sum()
        counts[linked] += copies[probe]
    return counts


def _diff_from_majority(token_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference with the tokens found in a majority of the sets.

    Two sets have the same symmetric difference as their diffs, and near-duplicates have small diffs.
    """
    vocabulary, doc_frequencies = np.unique(
        np.concatenate(token_sets), return_counts=True
    )
    majority = vocabulary[2 * doc_frequencies > len(token_sets)]
    return [np.setxor1d(tokens, majority, assume_unique=True) for tokens in token_sets]


def _flatten_with_lengths(
    lists: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    arrays = [np.asarray(values).astype(np.int64) for values in lists]
    return np.concatenate(arrays), np.array([len(values) for values in lists])
