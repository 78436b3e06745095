"""A softmax classifier that predicts a text's domain from hashed word and stem features.

A stem is a fixed-length byte prefix of a word. It lets a rare word form, or one with punctuation
attached, share training signal with all other words that have the same prefix.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.arrays import (
    TextChunk,
    hash_spans,
    lower_ascii,
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    split_words,
)
from cellfolio.llm.frames import limit_arrow_batch_size, to_utf8, with_struct_fields

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# The lowest feature indices are reserved for bins of text length and lexical diversity.
_NUM_BINS = 16
_STEM_BYTES = 6
_MIN_FEATURE_COUNT = 4
_MINIBATCH_SIZE = 64
_MIN_STEPS = 120
_EPOCHS = 4
_LEARNING_RATE = 0.5
_SHRINKAGE = 0.1


class DomainModel(NamedTuple):
    """Domain names and the broadcast weight matrix of shape (hashed features, domains)."""

    domains: list[str]
    weights: Broadcast

    def predict(self, text_column: str) -> Column:
        """Return a struct of ``n_tokens`` (words) and ``posterior`` (probability per domain)."""
        predict = partial(_predict, weights=self.weights)
        return make_text_udf(predict, "n_tokens long, posterior array<double>")(
            to_utf8(text_column)
        )


def fit_domain_model(
    documents: DataFrame,
    labels: DataFrame,
    domain: Column,
    max_examples: int = 6_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DomainModel:
    """Train a domain classifier on the documents whose ids appear in ``labels``.

    Rows with a null id or domain are ignored, and an empty training set gives a model with no
    domains. If both tables have a column, ``domain`` resolves it against ``labels``.

    Args:
        domain: expression for an example's domain name; may use columns from both tables.
        max_examples: maximum number of labelled rows to use, sampled by a hash of their id.
            Their ids are broadcast, and their hashed features are collected to train on the driver.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sampled_labels = (
        labels.filter(F.isnotnull(id_column))
        .orderBy(F.xxhash64(id_column))
        .limit(max_examples)
    )
    label_columns = [name for name in labels.columns if name != id_column]
    examples = (
        documents.drop(*label_columns)
        .join(F.broadcast(sampled_labels), id_column)
        .select(
            domain.cast("string").alias("domain"), to_utf8(text_column).alias("bytes")
        )
        .filter(F.isnotnull("domain"))
    )
    table = (
        with_struct_fields(
            examples,
            make_text_udf(_extract_feature_lists, "features array<int>")(
                F.col("bytes")
            ),
        )
        .select("domain", "features", F.xxhash64("bytes", "domain").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    domains, class_ids = np.unique(table["domain"].to_pylist(), return_inverse=True)
    feature_lists = table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    counts = feature_lists.value_lengths().to_numpy()
    weights = _fit(features, counts, class_ids, len(domains))
    return DomainModel(
        domains.tolist(), documents.sparkSession.sparkContext.broadcast(weights)
    )


def _extract_features(texts: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices, and the feature and word counts of each text."""
    words = split_words(texts)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    starts = np.append(words.starts, words.starts[long_words])
    ends = np.append(words.ends, words.starts[long_words] + _STEM_BYTES)
    hashes = hash_spans(lower_ascii(texts.data), starts, ends)
    feature_ids = np.maximum(
        (hashes >> (64 - _FEATURE_BITS)).view(np.int64), 2 * _NUM_BINS
    )
    text_ids = np.append(words.text, words.text[long_words])
    packed_keys = np.sort(text_ids << _FEATURE_BITS | feature_ids)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    n_distinct = np.bincount(packed_keys >> _FEATURE_BITS, minlength=len(words.counts))

    length_bins = np.minimum(np.log2(1 + words.counts).astype(np.int64), _NUM_BINS - 1)
    diversity_bins = _NUM_BINS + _NUM_BINS * n_distinct // (
        np.bincount(text_ids, minlength=len(n_distinct)) + 1
    )
    insert_at = np.repeat(lengths_to_offsets(n_distinct)[:-1], 2)
    features = np.insert(
        packed_keys & (_NUM_FEATURES - 1),
        insert_at,
        np.stack([length_bins, diversity_bins], 1).ravel(),
    )
    return features, n_distinct + 2, words.counts


def _extract_feature_lists(texts: TextChunk) -> dict[str, pa.Array]:
    features, counts, _ = _extract_features(texts)
    offsets = lengths_to_offsets(counts).astype(np.int32)
    return {"features": pa.ListArray.from_arrays(offsets, features.astype(np.int32))}


def _compute_posteriors(
    weights: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    logits = np.add.reduceat(
        weights.take(features, 0), lengths_to_offsets(counts)[:-1], dtype=np.float64
    )
    exp_logits = np.exp(logits - logits.max(1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def _predict(texts: TextChunk, weights: Broadcast) -> dict:
    features, counts, n_words = _extract_features(texts)
    posteriors = _compute_posteriors(weights.value, features, counts)
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * posteriors.shape[1]
    return {
        "n_tokens": n_words,
        "posterior": pa.ListArray.from_arrays(offsets, posteriors.ravel()),
    }


def _fit(
    features: np.ndarray, counts: np.ndarray, class_ids: np.ndarray, width: int
) -> np.ndarray:
    """Minimise cross-entropy with AdaGrad, applying L1 shrinkage to the weights in each update."""
    weights = np.zeros((_NUM_FEATURES, width), np.float32)
    squared_grad_sums = np.ones((_NUM_FEATURES, width), np.float32)
    meets_min_count = (
        np.bincount(features, minlength=_NUM_FEATURES) >= _MIN_FEATURE_COUNT
    )
    offsets = lengths_to_offsets(counts)
    for batch in _sample_minibatches(len(counts)):
        batch_features = features[concat_ranges(offsets[batch], counts[batch])]
        errors = (
            _compute_posteriors(weights, batch_features, counts[batch])
            - np.eye(width)[class_ids[batch]]
        )
        active_features, inverse = np.unique(batch_features, return_inverse=True)
        class_gradients = [
            np.bincount(inverse, np.repeat(error, counts[batch])) for error in errors.T
        ]
        gradient = np.stack(class_gradients, 1) * meets_min_count[active_features, None]
        squared_grad_sums[active_features] += gradient**2
        rates = _LEARNING_RATE / np.sqrt(squared_grad_sums[active_features])
        updated = weights[active_features] - rates * gradient
        weights[active_features] = np.sign(updated) * np.maximum(
            np.abs(updated) - rates * _SHRINKAGE, 0
        )
    return weights


def _sample_minibatches(n_examples: int) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    for _ in range(
        max(_EPOCHS * n_examples // _MINIBATCH_SIZE, _MIN_STEPS) if n_examples else 0
    ):
        yield rng.integers(n_examples, size=_MINIBATCH_SIZE)
