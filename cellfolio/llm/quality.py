"""Quality rules based on the share of a text covered by repeated n-grams and duplicate lines.

Texts are evaluated independently, in a single scan with no shuffle. N-grams and lines are compared
by 64-bit hashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.arrays import (
    GOLDEN_GAMMA,
    TextChunk,
    WordSpans,
    hash_spans,
    mix64,
    lengths_to_offsets,
    make_text_udf,
    split_words,
)
from cellfolio.llm.frames import limit_arrow_batch_size, to_utf8, with_struct_fields

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. Shares are relative to its total word characters.

    The defaults allow a refrain or a restated paragraph but reject highly repetitive text.

    Attributes:
        max_repeat_word_percent: the maximum percentage of words inside repeated trigrams.
        max_ngram_shares: the maximum share of characters inside repeated n-grams, keyed by n-gram
            length. First occurrences count, and overlapping n-grams count each character once.
        max_line_share: the maximum share of characters in lines that duplicate an earlier line.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.45, 7: 0.42, 10: 0.40}
    )
    max_line_share: float = 0.30
    max_symbol_share: float = 0.05


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with quality metrics, the names of violated rules and a ``kept`` flag.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``dup_line_chars``, ``dup_<n>gram_chars`` for each length, ``base_failed`` (too short, or too
    many repeated words), ``broken_rules`` and ``kept``.

    Null or empty text has no words, so all its counts are zero and it fails as too short. Texts are
    never truncated, a value exactly at its threshold passes, and duplicate rows are preserved.
    """
    limit_arrow_batch_size(documents.sparkSession)
    lengths = sorted(rules.max_ngram_shares)
    metric_columns = [
        *_COUNT_COLUMNS,
        *(f"dup_{length}gram_chars" for length in lengths),
    ]
    metrics_udf = make_text_udf(
        partial(_compute_metrics, lengths=lengths),
        ", ".join(f"{n} long" for n in metric_columns),
    )

    def exceeds_share(count_column: str, max_share: float) -> Column:
        return F.coalesce(
            F.try_divide(count_column, "word_chars") > max_share, F.lit(False)
        )

    n_words = F.col("n_words")
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_word_percent * n_words,
        "repeated_lines": exceeds_share("dup_line_chars", rules.max_line_share),
        **{
            f"repeated_{n}grams": exceeds_share(
                f"dup_{n}gram_chars", rules.max_ngram_shares[n]
            )
            for n in lengths
        },
        "symbols": exceeds_share("n_symbols", rules.max_symbol_share),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    return with_struct_fields(documents, metrics_udf(to_utf8(text_column))).withColumns(
        {
            "base_failed": violations["too_short"] | violations["repeated_words"],
            "kept": reasons == "",
            "broken_rules": reasons,
        }
    )


def _compute_metrics(texts: TextChunk, lengths: Sequence[int]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_chars = _count_word_chars(texts, words)

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(words.counts)).astype(np.int64)

    repeated_words = dict(
        _find_repeated_ngram_words(texts, words, {_REPEAT_WINDOW, *lengths})
    )
    dup_starts, dup_ends = _find_duplicate_lines(texts, words)
    char_offsets = lengths_to_offsets(word_chars)
    symbol_offsets = np.flatnonzero(_IS_SYMBOL.take(texts.data))
    return {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[lengths_to_offsets(words.counts)]),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, texts.offsets)),
        "n_dup_lines": sum_by_text(words.text[dup_starts]),
        "n_repeat_words": sum_by_text(words.text[repeated_words[_REPEAT_WINDOW]]),
        "dup_line_chars": sum_by_text(
            words.text[dup_starts], char_offsets[dup_ends] - char_offsets[dup_starts]
        ),
        **{
            f"dup_{n}gram_chars": sum_by_text(
                words.text[repeated_words[n]], word_chars[repeated_words[n]]
            )
            for n in lengths
        },
    }


def _count_word_chars(texts: TextChunk, words: WordSpans) -> np.ndarray:
    """Count the code points in each word: its byte length minus UTF-8 continuation bytes."""
    continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.starts, continuation_offsets, "right") - 1
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_repeated_ngram_words(
    texts: TextChunk, words: WordSpans, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the indices of words inside an n-gram repeated within its text.

    An n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can repeat only if
    its prefix does, so each length checks only the start positions kept by the previous length.
    """
    word_hashes = hash_spans(texts.data, words.starts, words.ends)
    text_end = lengths_to_offsets(words.counts)[1:][words.text]
    starts = np.arange(len(word_hashes))
    rolling_hashes = mix64(words.text.view(np.uint64))
    for length in range(1, max(lengths) + 1):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + word_hashes.take(
            starts + (length - 1), mode="clip"
        )
        if length not in lengths:
            continue
        in_bounds = np.flatnonzero(starts + length <= text_end[starts])
        repeated = in_bounds[_is_duplicated(rolling_hashes[in_bounds])]
        starts = starts[repeated]
        rolling_hashes = rolling_hashes[repeated]
        is_covered = np.zeros(len(word_hashes), bool)
        for offset in range(length):
            is_covered[starts + offset] = True
        yield length, np.flatnonzero(is_covered)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    equal_to_next = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equal_to_next]] = is_duplicate[order[equal_to_next + 1]] = True
    return is_duplicate


def _find_duplicate_lines(
    texts: TextChunk, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.offsets[1:]]))
    first_word = np.searchsorted(words.starts, starts)
    end_word = np.searchsorted(words.starts, ends)
    non_blank = np.flatnonzero(end_word > first_word)
    text_indices = words.text[first_word[non_blank]].view(np.uint64)
    hashes = hash_spans(texts.data, starts[non_blank], ends[non_blank]) + mix64(
        text_indices
    )
    duplicates = np.delete(non_blank, np.unique(hashes, return_index=True)[1])
    return first_word[duplicates], end_word[duplicates]
