"""Exact substring deduplication: remove long substrings that occur more than once in the corpus.

A global suffix array would be many times the corpus size, so it is built in independent partitions:

1. Assign every window to its anchor (minimizer), the n-gram in it with the smallest hash. Equal
   windows have equal anchors and adjacent windows usually share one, so a text yields few runs.
2. Drop runs whose anchor occurs once, since they cannot contain duplicates. Extract the bytes of
   the remaining runs as passages and shuffle them by anchor.
3. Sort the suffixes of each task's passages by bucket-pointer refinement. Windows in the same
   bucket are byte-identical: hashes only drive partitioning, so collisions cause no false matches.

Hot anchors, those too large for one task, are salted. Each salted sort reports its local duplicates
and forwards every distinct window once to another round, which repeats these steps with a longer
n-gram. In the final rounds the n-gram is the whole window, so a hot anchor is a single string and
its data shrinks a thousandfold.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfolio.llm.arrays import (
    GOLDEN_GAMMA,
    iter_text_chunks,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from cellfolio.llm.frames import (
    row_key,
    materialize,
    unique_column_name,
    limit_arrow_batch_size,
    to_utf8,
    with_struct_fields,
)
from cellfolio.llm.suffix_buckets import compute_bucket_pointers
from cellfolio.operators.joins import join_lookup

_WINDOWS_PER_SCAN = 1 << 15
_BYTES_PER_SORT = 56_000
_RUN_SCHEMA = "id binary, start long, length long, anchor long, anchors long"
_PASSAGE_SCHEMA = "key binary, start long, anchor long, crowded boolean, bytes binary"
_SPAN_SCHEMA = "key binary, start long, end long, bytes binary"
_EDIT_SCHEMA = "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 400,
    crowded_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's duplicate spans as ``removed_spans`` and its remaining text as ``kept_bytes``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also
    occurs elsewhere, in the same text or another. All occurrences are removed, including
    overlapping ones. Spans are maximal and sorted, with zero-based byte offsets and an exclusive
    end. A span boundary may split a multi-byte character, so the remainder is returned as bytes.

    Nothing is removed from null, empty or short texts, and null yields empty bytes. Duplicate rows
    count as separate occurrences. IDs may be null or duplicated, and text length is not limited.

    Args:
        crowded_bytes: passage bytes per anchor above which it is salted; does not affect results.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    limit_arrow_batch_size(documents.sparkSession)
    key_column = unique_column_name(documents, "row")
    spans_column = unique_column_name(documents, "found")
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    texts = keyed.select(key_column, key_column, F.lit(0), to_utf8(text_column)).toDF(
        "id", "key", "offset", "bytes"
    )

    first_gram_size = 1 << max((window // 2).bit_length() - 1, 0)
    gram_sizes = [first_gram_size, window - window // 12, window, window, window]
    spans = (
        _find_duplicate_spans(texts, window, gram_sizes, crowded_bytes)
        .groupBy(F.col("key").alias(key_column))
        .agg(F.collect_set(F.struct("start", "end")).alias(spans_column))
    )
    edit = F.arrow_udf(_remove_spans, _EDIT_SCHEMA)(
        to_utf8(text_column), F.sort_array(spans_column)
    )
    return with_struct_fields(keyed.join(spans, key_column, "left"), edit).drop(
        key_column, spans_column
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, gram_sizes: Sequence[int], crowded_bytes: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans covering all duplicate windows.

    Each row of ``texts`` has an ``id`` and holds the ``bytes`` at ``offset`` in source row ``key``.
    """
    gram, *remaining_gram_sizes = gram_sizes
    find_runs = partial(_find_anchor_runs, window=window, gram=gram)
    runs = materialize(
        texts.select("id", "bytes").mapInArrow(find_runs, _RUN_SCHEMA), "anchor-runs"
    )

    num_salts = F.ceil(F.sum("length") / crowded_bytes).alias("salts")
    hot_anchors = (
        runs.groupBy("anchor")
        .agg(num_salts)
        .filter((F.col("salts") > 1) & bool(remaining_gram_sizes))
    )
    hot_anchors = materialize(hot_anchors, "crowded-anchors")
    is_hot = F.isnotnull("salts")
    salted_anchor = F.xxhash64("anchor", F.pmod(F.xxhash64("id", "start"), "salts"))
    candidate_runs = (
        join_lookup(runs, hot_anchors, "anchor")
        .withColumn("anchor", F.when(is_hot, salted_anchor).otherwise(F.col("anchor")))
        .withColumn("anchors", F.sum("anchors").over(Window.partitionBy("anchor")))
        .filter(is_hot | (F.col("anchors") > 1))
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "length", "anchor", is_hot)).alias("runs"))
    )
    texts_with_runs = texts.join(candidate_runs, "id").withColumn(
        "runs", F.sort_array("runs")
    )
    passages = materialize(
        texts_with_runs.mapInArrow(_extract_passages, _PASSAGE_SCHEMA), "passages"
    )

    def sort_suffixes(hot: bool) -> DataFrame:
        return (
            passages.filter(F.col("crowded") == hot)
            .select("anchor", "bytes", "key", "start")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_sort_passages, window=window, hands_on=hot), _SPAN_SCHEMA
            )
        )

    spans = sort_suffixes(hot=False).drop("bytes")
    if hot_anchors.isEmpty():
        return spans
    hot_spans = materialize(sort_suffixes(hot=True), "crowded-spans")
    span_id = F.concat("key", F.concat_ws(":", "start", "end").cast("binary"))
    unresolved = hot_spans.filter(F.isnotnull("bytes")).select(
        span_id, "key", "start", "bytes"
    )
    next_round_spans = _find_duplicate_spans(
        unresolved.toDF(*texts.columns), window, remaining_gram_sizes, crowded_bytes
    )
    return spans.union(hot_spans.filter(F.isnull("bytes")).drop("bytes")).union(
        next_round_spans
    )


def _find_anchor_runs(batches: Batches, window: int, gram: int) -> Batches:
    """Yield runs of consecutive windows sharing an anchor, with its occurrence count per run."""
    for batch in batches:
        for texts in iter_text_chunks(batch["bytes"], 1 << 22):
            scan_starts = range(0, len(texts.data) - window + 1, _WINDOWS_PER_SCAN)
            runs = [
                _scan_windows(texts.data, texts.offsets, start, window, gram)
                for start in scan_starts
            ]
            if runs:
                text_idx, *columns = map(np.concatenate, zip(*runs))
                columns.insert(0, batch["id"].take(text_idx + texts.rows.start))
                yield pa.record_batch(
                    columns, ["id", "start", "length", "anchor", "anchors"]
                )


def _scan_windows(
    data: np.ndarray, offsets: np.ndarray, scan_start: int, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Find the anchor runs among the windows that start in one block of a text buffer."""
    hashes = _hash_ngrams(
        data[scan_start : scan_start + _WINDOWS_PER_SCAN + window - 1], gram
    )
    anchor_positions = _sliding_argmin(hashes, window - gram + 1)

    is_start = np.ones(len(anchor_positions), bool)
    is_start[1:] = anchor_positions[1:] != anchor_positions[:-1]
    text_bounds = np.concatenate([offsets, offsets - window + 1]) - scan_start
    is_start[
        text_bounds[(text_bounds >= 0) & (text_bounds < len(anchor_positions))]
    ] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(anchor_positions))
    text_idx = np.searchsorted(offsets, scan_start + starts, "right") - 1
    in_text = scan_start + starts + window <= offsets[text_idx + 1]
    starts = starts[in_text]
    window_counts = window_counts[in_text]
    text_idx = text_idx[in_text]
    anchors = hashes[anchor_positions[starts]].view(np.int64)

    # Periodic text repeats the same anchor; merge those runs so it is extracted only once.
    is_new_run = np.ones(len(starts), bool)
    is_new_run[1:] = (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    run_idx = np.flatnonzero(is_new_run)
    run_bounds = np.append(run_idx, len(starts))
    lengths = np.diff(lengths_to_offsets(window_counts)[run_bounds]) + window - 1
    text_idx = text_idx[run_idx]
    return (
        text_idx,
        scan_start + starts[run_idx] - offsets[text_idx],
        lengths,
        anchors[run_idx],
        np.diff(run_bounds),
    )


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at each position, doubling the hashed span on each iteration."""
    span = min(8, gram)
    hashes = sliding_uint64(data)[: len(data) - span + 1] << (64 - 8 * span)
    while True:
        hashes ^= hashes >> 32
        hashes *= GOLDEN_GAMMA
        if span == gram:
            return hashes
        step = min(span, gram - span)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        span += step


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of every ``width`` consecutive hashes, by upper 40 bits."""
    index_mask = np.uint64((1 << 24) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & index_mask).view(np.int64)


def _extract_passages(batches: Batches) -> Batches:
    for batch in batches:
        for texts in iter_text_chunks(batch["bytes"]):
            rows = batch[texts.rows]
            text_idx = rows["runs"].value_parent_indices().to_numpy()
            start, length, anchor, is_hot = rows["runs"].flatten().flatten()
            data, buffer_starts = (
                texts.data.tobytes(),
                texts.offsets[text_idx] + start.to_numpy(),
            )
            passages = [
                data[pos : pos + size]
                for pos, size in zip(buffer_starts.tolist(), length.to_pylist())
            ]
            start = rows["offset"].to_numpy()[text_idx] + start.to_numpy()
            yield pa.record_batch(
                [
                    rows["key"].take(text_idx),
                    start,
                    anchor,
                    is_hot,
                    pa.array(passages, pa.binary()),
                ],
                ["key", "start", "anchor", "crowded", "bytes"],
            )


def _sort_passages(batches: Batches, window: int, hands_on: bool) -> Batches:
    """Suffix-sort deduplicated passages in batches, keeping each anchor within a single batch."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    occurrences, buffered_bytes = defaultdict(list), 0
    for _, passages in groupby(rows, itemgetter(0)):
        for _, passage, key, start in passages:
            buffered_bytes += 0 if passage in occurrences else len(passage)
            occurrences[passage].append((key, start))
        if buffered_bytes >= _BYTES_PER_SORT:
            yield _find_shared_bucket_spans(occurrences, window, hands_on)
            occurrences, buffered_bytes = defaultdict(list), 0
    if occurrences:
        yield _find_shared_bucket_spans(occurrences, window, hands_on)


def _find_shared_bucket_spans(
    occurrences: dict[bytes, list[tuple[bytes, int]]], window: int, hands_on: bool
) -> pa.RecordBatch:
    """Return the spans of windows that share a bucket, for every occurrence of each passage.

    If ``hands_on`` is set, also return spans covering the first window of each bucket, with their
    bytes, as input to the next round.
    """
    locations = list(occurrences.values())
    lengths = np.array([len(passage) for passage in occurrences])
    # A separator byte stops runs of duplicate windows from merging across passages.
    offsets = lengths_to_offsets(lengths + 1)
    data = np.frombuffer(b"\0".join(occurrences), np.uint8)
    starts = concat_ranges(offsets[:-1], lengths - window + 1)
    buckets = compute_bucket_pointers(data, window)[starts]
    occurrence_counts = np.repeat(
        [len(group) for group in locations], lengths - window + 1
    )

    def merge_windows(selected: np.ndarray) -> list[list[int]]:
        mask = np.zeros(len(data), bool)
        mask[starts[selected]] = True
        run_starts, run_ends = find_true_runs(mask)
        passage_idx = np.searchsorted(offsets, run_starts, "right") - 1
        base = offsets[passage_idx]
        return np.stack(
            [passage_idx, run_starts - base, run_ends + window - 1 - base], 1
        ).tolist()

    duplicates = merge_windows(np.bincount(buckets, occurrence_counts)[buckets] > 1)
    spans = [
        (key, offset + start, offset + end, None)
        for index, start, end in duplicates
        for key, offset in locations[index]
    ]
    if hands_on:
        passages = list(occurrences)
        for index, start, end in merge_windows(
            np.unique(buckets, return_index=True)[1]
        ):
            key, offset = locations[index][0]
            spans.append(
                (key, offset + start, offset + end, passages[index][start:end])
            )
    fields = {
        "key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(spans, pa.struct(fields)))


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted spans into maximal spans and concatenate the remaining bytes."""
    edits = []
    for text, spans in zip(texts.to_pylist(), found.to_pylist()):
        kept_chunks, removed_spans, cursor = [], [], 0
        for span in spans or ():
            if not removed_spans or span["start"] > cursor:
                kept_chunks.append(text[cursor : span["start"]])
                removed_spans.append(span)
            cursor = removed_spans[-1]["end"] = max(cursor, span["end"])
        edits.append((b"".join([*kept_chunks, text[cursor:]]), removed_spans))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        edits,
        pa.struct({"kept_bytes": pa.binary(), "removed_spans": pa.list_(span_type)}),
    )
