"""Partition documents into shards of similar byte size by histogram sort (Kale and Krishnan, 1993).

Splitters are computed before any rows are shuffled. Each pass counts the exact bytes between
candidate keys across all partitions, then adds finer probes wherever a splitter is still outside
its tolerance. The rows are then shuffled once.

Each shard is split into enough key ranges to use all shuffle partitions. The histogram also gives
each range's exact row offset, so rows can be numbered without one task reading a whole shard.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cellfolio.llm.frames import (
    long_array_literal,
    materialize,
    text_or_empty,
    unique_column_name,
)

_PROBES_PER_SPLITTER = 32
# Splitters within a shard only balance tasks, so they may be off by this fraction of a range.
_RANGE_TOLERANCE = 0.1


class _Splitter(NamedTuple):
    """A range's first key (None past the last key) and the number of rows with smaller keys."""

    key: int | None
    rows_below: int


def assign_shards(
    documents: DataFrame,
    shards: int = 16,
    tolerance: float = 0.001,
    key: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and consecutive ``slot`` within that shard.

    The size is the text's UTF-8 length plus one separator byte, so 1 for null or empty text. Rows
    with equal keys, such as duplicates, share a shard and get consecutive slots. If a single key
    exceeds the tolerance, as a very long text may, the boundary moves to its nearer edge, which can
    leave shards empty. Null IDs are hashed like any other, and empty input gives empty output.

    Args:
        tolerance: maximum deviation of a boundary from its target, as a fraction of shard bytes.
        key: deterministic 64-bit sort key; null is treated as 0. The default order is pseudo-random
            and keeps identical texts adjacent, splitting them only when needed for balance.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty(text_column)
    if key is None:
        text_hash_prefix = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24)
        key = text_hash_prefix + F.shiftrightunsigned(F.xxhash64(id_column), 40)
    key_column = unique_column_name(documents, "key")
    range_column = unique_column_name(documents, "range")
    size = F.octet_length(text).cast("long") + 1
    keyed = documents.withColumns(
        {key_column: F.coalesce(key.cast("long"), F.lit(0)), "size": size}
    )

    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges_per_shard = -(-num_partitions // shards)
    num_ranges = shards * ranges_per_shard
    tolerances = [
        (
            _RANGE_TOLERANCE / num_ranges
            if index % ranges_per_shard
            else tolerance / shards
        )
        for index in range(num_ranges)
    ]
    weights = materialize(
        keyed.select(F.col(key_column).alias("key"), "size"), "shard-weights"
    )
    splitters = _find_splitters(weights, tolerances)

    bounds = [splitter.key for splitter in splitters[1:] if splitter.key is not None]
    slot_offsets = long_array_literal(
        splitter.rows_below - splitters[index - index % ranges_per_shard].rows_below
        for index, splitter in enumerate(splitters)
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_column).orderBy(key_column, id_column)
    )
    return (
        keyed.withColumn(range_column, _bisect_right(F.col(key_column), bounds))
        .repartitionById(num_ranges, range_column)
        .withColumn(
            "shard", F.floor(F.col(range_column) / ranges_per_shard).cast("int")
        )
        .withColumn("slot", F.get(slot_offsets, range_column) + row_number - 1)
        .drop(key_column, range_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory per shard, without a shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _find_splitters(weights: DataFrame, tolerances: Sequence[float]) -> list[_Splitter]:
    """Find splitters for equal-sized ranges, within ``tolerances`` as fractions of total bytes."""
    probes: set[int] = set()
    while bins := _build_histogram(weights, sorted(probes)):
        bytes_below = [0, *accumulate(bin_row.bytes for bin_row in bins)]
        rows_below = [0, *accumulate(bin_row.rows for bin_row in bins)]
        edges = [*(bin_row.low for bin_row in bins), None]
        splitters = []
        bins_to_refine = Counter()
        probes = set()
        for index, tolerance in enumerate(tolerances):
            target = bytes_below[-1] * index // len(tolerances)
            bin_idx = bisect_right(bytes_below, target) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target), edge)
                for edge in (bin_idx, bin_idx + 1)
            )
            splitters.append(_Splitter(edges[edge], rows_below[edge]))
            probes.update(
                key for key in edges[bin_idx : bin_idx + 2] if key is not None
            )
            if (
                error > tolerance * bytes_below[-1]
                and bins[bin_idx].low < bins[bin_idx].high
            ):
                bins_to_refine[bins[bin_idx]] += _PROBES_PER_SPLITTER
        if not bins_to_refine:
            return splitters
        for bin_row, count in bins_to_refine.items():
            probes.update(
                bin_row.high - (bin_row.high - bin_row.low) * i // count
                for i in range(count)
            )
    return [_Splitter(None, 0)] * len(tolerances)


def _build_histogram(weights: DataFrame, probes: Sequence[int]) -> list[Row]:
    """Collect each bin's key range, byte size and row count: at most ``len(probes) + 1`` rows."""
    bins = weights.groupBy(_bisect_right(F.col("key"), probes).alias("cell")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
    )
    return sorted(bins.collect())


def _bisect_right(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted bounds less than or equal to ``key`` using binary search."""
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(bounds).bit_length()))
    )
    bounds_array = long_array_literal(bounds)

    def advance(position: Column, step: Column) -> Column:
        candidate = (position + step).cast("int")
        return F.when(F.get(bounds_array, candidate - 1) <= key, candidate).otherwise(
            position
        )

    return F.aggregate(steps, F.lit(0), advance)
