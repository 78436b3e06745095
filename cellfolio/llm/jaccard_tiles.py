"""Verify Jaccard join candidates without enumerating the pairs of a large cluster.

Candidates are grouped into buckets (``home``), and a task compares the documents of one tile: a
whole bucket, or one or two blocks of a large one. It skips pairs that are already connected and
emits one link per document, so work and output are linear in the size of a near-duplicate cluster.

A large bucket is first hash-partitioned into blocks twice, with different seeds, which connects
almost all near-duplicates. Every document outside the bucket's largest component is then compared
with all blocks. Only pairs within that component are skipped, and they cannot change any cluster.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.arrays import iter_text_chunks, lengths_to_offsets, concat_ranges
from cellfolio.llm.frames import materialize
from cellfolio.llm.shingles import build_token_sets
from cellfolio.operators.graphs import connected_components
from cellfolio.operators.joins import join_lookup

# Small sets count as this many shingles, which also bounds the number of documents per block.
_MIN_LOAD = 250


@dataclass(frozen=True)
class Similarity:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the percentage is from 1 to 100"
            )

    def prefix_lengths(
        self, sizes: np.ndarray, matches: np.ndarray | int
    ) -> np.ndarray:
        """Return the prefix lengths that guarantee ``matches`` shared tokens with any similar set."""
        return np.minimum(sizes * (100 - self.percent) // 100 + matches, sizes)


class _TileMember(NamedTuple):
    """A document in a tile. Sides 0 and 1 are compared only with each other, side 2 with itself."""

    tile: int
    component: int
    side: int
    matches: int
    tokens: np.ndarray


def find_verified_components(
    candidates: DataFrame, similarity: Similarity, order: Broadcast, block_shingles: int
) -> DataFrame:
    """Return each ``id`` that is similar to another, with its ``component`` (one member's id).

    ``candidates`` is a materialized table of ``id``, ``bytes``, ``homes``, ``size`` and ``matches``.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        find_links = partial(_find_links_in_tiles, similarity=similarity, order=order)
        return (
            tiles.select("tile", "component", "side", "matches", "bytes")
            .repartition("tile")
            .sortWithinPartitions("tile", "component")
            .mapInArrow(find_links, "source long, target long")
        )

    def build_components(links: DataFrame) -> DataFrame:
        return materialize(
            connected_components(links).toDF("id", "component"), "components"
        )

    bucket_members, large_buckets = explode_to_buckets(candidates, block_shingles)
    components = build_components(verify_tiles(_build_initial_tiles(bucket_members)))
    if large_buckets.isEmpty():
        return components
    large_bucket_members = (
        bucket_members.filter(F.isnotnull("blocks"))
        .drop("homes")
        .join(components, "id", "left")
    )
    large_bucket_members = materialize(
        large_bucket_members.withColumn("component", F.coalesce("component", "id")),
        "crowds",
    )
    new_links = materialize(
        verify_tiles(_build_remaining_tiles(large_bucket_members, block_shingles)),
        "bridges",
    )
    return (
        components
        if new_links.isEmpty()
        else build_components(new_links.union(components))
    )


def explode_to_buckets(
    candidates: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per candidate and bucket (``home``), and a table of the large buckets.

    ``blocks`` is the block count of a large bucket, and null for a bucket that fits in one block.
    """
    load = F.least(F.greatest("size", F.lit(_MIN_LOAD)), F.lit(block_shingles))
    bucket_members = candidates.withColumn("home", F.explode("homes")).withColumn(
        "load", load
    )
    block_counts = bucket_members.groupBy("home").agg(
        F.ceil(F.sum("load") / block_shingles).alias("blocks")
    )
    large_buckets = materialize(block_counts.filter(F.col("blocks") > 1), "large-homes")
    return join_lookup(bucket_members, large_buckets, "home"), large_buckets


def assign_block(n_blocks: Column | str, *seed_columns: str) -> Column:
    """Hash each row to one of its bucket's ``n_blocks`` blocks."""
    return F.pmod(F.xxhash64(*seed_columns, "home", "id"), n_blocks)


def replicate_to_tiles(
    bucket_members: DataFrame, block: Column, partners: Column
) -> DataFrame:
    """Replicate rows for each of the first ``partners`` blocks, adding ``tile`` and ``side``."""
    own_block = F.col("own")
    other_block = F.col("other")
    return (
        bucket_members.withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "home",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ),
        )
        .withColumn(
            "side",
            F.when(own_block == other_block, 2).otherwise(
                (own_block > other_block).cast("int")
            ),
        )
    )


def read_tiles(
    batches: Iterator[pa.RecordBatch],
    member_factory: Callable,
    similarity: Similarity,
    order: Broadcast,
) -> Iterator[list]:
    """Group rows by tile, skipping tiles with fewer than two rows.

    Each row is converted by ``member_factory``, with its tokens in place of ``bytes``.
    """

    def iter_members() -> Iterator:
        for batch in batches:
            for texts in iter_text_chunks(batch["bytes"]):
                columns = batch[texts.rows].drop_columns("bytes").to_pydict().values()
                yield from map(
                    member_factory,
                    *columns,
                    build_token_sets(texts, similarity.words, order.value),
                )

    tiles = (list(tile) for _, tile in groupby(iter_members(), attrgetter("tile")))
    return (tile for tile in tiles if len(tile) > 1)


def _build_initial_tiles(bucket_members: DataFrame) -> DataFrame:
    """Build one tile per small bucket, and one per block of a large bucket for each of two seeds."""
    seeds = F.when(F.isnull("blocks"), F.lit([0])).otherwise(F.lit([0, 1]))
    block = assign_block(F.coalesce("blocks", F.lit(1)), "deal")
    return bucket_members.withColumn("deal", F.explode(seeds)).withColumns(
        {
            "tile": F.xxhash64("home", "deal", block),
            "component": F.col("id"),
            "side": F.lit(2),
        }
    )


def _build_remaining_tiles(
    large_bucket_members: DataFrame, block_shingles: int
) -> DataFrame:
    """Pair each block of documents outside a bucket's largest component with every block."""
    plans = (
        large_bucket_members.groupBy("home", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("home")
        .agg(
            F.max_by("component", "load").alias("core"),
            F.ceil(F.max("load") / block_shingles).alias("inner"),
            F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    n_outer_blocks = F.col("outer")
    in_largest_component = F.col("component") == F.col("core")
    return replicate_to_tiles(
        join_lookup(
            large_bucket_members, materialize(plans, "tile-plans"), "home", "inner"
        ),
        block=F.when(
            in_largest_component, n_outer_blocks + assign_block("inner")
        ).otherwise(assign_block("outer")),
        partners=F.when(in_largest_component, n_outer_blocks).otherwise(
            n_outer_blocks + F.col("inner")
        ),
    )


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, order: Broadcast
) -> Iterator[pa.RecordBatch]:
    tiles = read_tiles(batches, _TileMember, similarity, order)
    links = (link for tile in tiles for link in _link_components(tile, similarity))
    for link_batch in batched(links, 10_000):
        yield pa.record_batch(
            list(np.array(link_batch, np.int64).T), ["source", "target"]
        )


def _link_components(
    members: Sequence[_TileMember], similarity: Similarity
) -> set[tuple[int, int]]:
    """Return links from each existing component to the lowest component id it joins in this tile."""
    _, *columns, token_sets = zip(*members)
    initial_labels, sides, matches = map(np.array, columns)
    sizes = np.array([len(tokens) for tokens in token_sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, tokens = np.unique(np.concatenate(token_sets), return_inverse=True)
    in_probe = np.zeros(len(vocabulary), np.int32)

    labels = initial_labels.copy()
    lengths = similarity.prefix_lengths(sizes, matches)
    for probe, prefix_overlaps in count_overlaps_with_earlier(
        tokens[concat_ranges(offsets[:-1], lengths)], lengths
    ):
        size = sizes[probe]
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        earlier_sizes = sizes[:probe]
        pending = np.flatnonzero(
            (prefix_overlaps >= np.minimum(matches[:probe], matches[probe]))
            & (
                100 * np.minimum(earlier_sizes, size)
                >= similarity.percent * np.maximum(earlier_sizes, size)
            )
            & ((sides[:probe] != sides[probe]) | (sides[probe] == 2))
        )
        in_probe[probe_tokens] = 1
        # The first link usually connects all remaining candidates, so start with a small batch.
        batch_size = 1
        while len(pending := pending[labels[pending] != labels[probe]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 16
            hits = in_probe[tokens[concat_ranges(offsets[batch], sizes[batch])]]
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            linked = batch[
                100 * overlaps >= similarity.percent * (size + sizes[batch] - overlaps)
            ]
            if len(linked):
                merged_labels = labels[np.append(linked, probe)]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        in_probe[probe_tokens] = 0
    changed = labels != initial_labels
    return set(zip(initial_labels[changed].tolist(), labels[changed].tolist()))


def count_overlaps_with_earlier(
    values: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Count the values each document shares with each earlier one, using an inverted index."""
    sort_order = np.argsort(values, kind="stable")
    postings = np.repeat(np.arange(len(lengths)), lengths)[sort_order]
    list_starts = np.searchsorted(values[sort_order], values)
    n_earlier = np.argsort(sort_order) - list_starts
    offsets = lengths_to_offsets(lengths)
    for probe in range(1, len(lengths)):
        span = slice(offsets[probe], offsets[probe + 1])
        yield probe, np.bincount(
            postings[concat_ranges(list_starts[span], n_earlier[span])], minlength=probe
        )
