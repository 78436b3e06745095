"""Byte-level BPE tokenization that applies merges to distinct words instead of full documents.

The first pass counts words across the corpus and encodes each repeated word once, into a lexicon
of bounded size. The second pass encodes documents by lexicon lookup. Rare words missing from the
lexicon are encoded together for each large block of documents, so document text is never shuffled.
"""

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfolio.llm.arrays import (
    rebatch_by_bytes,
    iter_text_chunks,
    lengths_to_offsets,
    release_memory,
)
from cellfolio.llm.bpe_lexicon import TEXT_BYTES_PER_BLOCK, Lexicon, build_lexicon
from cellfolio.llm.bpe_replay import PairTable, build_pair_table, replay_merges
from cellfolio.llm.bpe_words import to_valid_utf8, word_splitter
from cellfolio.llm.frames import limit_arrow_batch_size, with_struct_fields

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a local file of ``base64 rank`` lines, by default in TOKENIZER_DIR."""
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    fields = rank_file.read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    lexicon: Lexicon | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full text, without special tokens.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Equal-rank
    merges in a word apply leftmost first. Duplicate rows are kept; empty input gives empty output.

    Args:
        lexicon: a lexicon prebuilt from any corpus with the same ranks, to skip the first pass.
    """
    encoder = _make_encoder(documents, ranks, lexicon, text_column)
    token_ids = F.arrow_udf(encoder, "array<int>")(to_valid_utf8(text_column))
    return with_struct_fields(documents, F.struct(token_ids.alias("token_ids")))


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_bytes``, which is null if the ID array is null or has a null or unknown ID."""
    decoder = _make_decoder(df.sparkSession, ranks)
    return df.withColumn("decoded_bytes", F.arrow_udf(decoder, "binary")(ids_column))


def round_trip(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    lexicon: Lexicon | None = None,
    text_column: str = "text",
) -> Column:
    """Return the :func:`encode` and :func:`decode` outputs as a struct, using a single worker."""
    encoder = _make_encoder(documents, ranks, lexicon, text_column)
    decoder = _make_decoder(documents.sparkSession, ranks)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in encoder(batches):
            yield pa.StructArray.from_arrays(
                [token_ids, decoder(token_ids)], ["token_ids", "decoded_bytes"]
            )

    schema = "token_ids array<int>, decoded_bytes binary"
    return F.arrow_udf(encode_and_decode, schema)(to_valid_utf8(text_column))


def _make_encoder(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    lexicon: Lexicon | None,
    text_column: str,
) -> Callable:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    lexicon = lexicon or build_lexicon(documents, ranks, text_column=text_column)
    broadcast_tables = spark.sparkContext.broadcast(
        (lexicon, dict(ranks), build_pair_table(ranks))
    )
    pretokenize = word_splitter()

    def encode_block(block: pa.Array) -> Iterator[pa.Array]:
        words = pretokenize(block)
        dict_array = words.values.dictionary_encode()
        word_indices = pa.ListArray.from_arrays(words.offsets, dict_array.indices)
        word_tokens = _encode_words(dict_array.dictionary, *broadcast_tables.value)
        return (
            _concat_word_tokens(word_indices[chunk.rows], word_tokens)
            for chunk in iter_text_chunks(block)
        )

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in rebatch_by_bytes(batches, TEXT_BYTES_PER_BLOCK):
            yield from encode_block(block)
            release_memory()

    return encode_partition


def _make_decoder(spark: SparkSession, ranks: Mapping[bytes, int]) -> Callable:
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array([None, *tokens, None], pa.binary())
    )

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        starts = range(0, len(token_ids), 256)
        return pa.concat_arrays(
            [
                _decode_token_ids(token_ids[i : i + 256], broadcast_tokens.value)
                for i in starts
            ]
        )

    return decode_batch


def _encode_words(
    words: pa.Array, lexicon: Lexicon, ranks: Mapping[bytes, int], pairs: PairTable
) -> pa.ListArray:
    """Encode distinct words by lexicon lookup, applying BPE merges to all misses in one batch."""
    lexicon_indices = pc.index_in(words, lexicon.words)
    is_miss = lexicon_indices.is_null().to_numpy(zero_copy_only=False)
    cached_ids = lexicon.token_ids.take(lexicon_indices.drop_null())
    computed_ids = replay_merges(words.filter(is_miss).to_pylist(), ranks, pairs)
    indices = (
        np.where(is_miss, len(cached_ids) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
    )
    return pa.concat_arrays([cached_ids, computed_ids]).take(indices)


def _concat_word_tokens(
    word_indices: pa.ListArray, word_tokens: pa.ListArray
) -> pa.ListArray:
    """Concatenate the token IDs of each text, given its words as indices into ``word_tokens``."""
    ordered_tokens = word_tokens.take(word_indices.flatten())
    offsets = ordered_tokens.offsets.take(
        lengths_to_offsets(word_indices.value_lengths().to_numpy())
    )
    return pa.ListArray.from_arrays(offsets, ordered_tokens.values)


def _decode_token_ids(token_ids: pa.ListArray, padded_tokens: pa.Array) -> pa.Array:
    """Decode each ID list to bytes; out-of-range IDs map to the vocabulary's null padding."""
    indices = (
        token_ids.flatten().fill_null(-1).to_numpy().clip(-1, len(padded_tokens) - 2)
        + 1
    )
    offsets = lengths_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    tokens = pa.ListArray.from_arrays(
        offsets, padded_tokens.take(indices), mask=token_ids.is_null()
    )
    return pc.binary_join(tokens, pa.scalar(b""))
