"""Test BPE merge replay against tiktoken, and round-trip decoding to bytes."""

import hashlib
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from cellfolio.llm import bpe
from cellfolio.llm.bpe_lexicon import build_lexicon
from cellfolio.llm.bpe_replay import build_pair_table, replay_merges
from cellfolio.llm.bpe_words import SPLIT_PATTERN, word_splitter
from cellfolio.llm.queries import bpe_round_trip
from cellfolio.llm.recipe import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, "I'll say it's  12,345\n\n\n  <|endoftext|>  "]
    texts += ["a" * 5_001, " " * 999, generate_text(1, 400_000)]
    result_df = bpe.decode(bpe.encode(create_documents_df(spark, texts), ranks), ranks)
    encode = build_reference_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded_bytes")
        == expected
    )


def test_unicode_character_classes_match_tiktoken(spark, ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 5)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i::40])
        for i in range(40)
    ]
    actual = collect_sorted_rows(
        bpe.encode(create_documents_df(spark, texts), ranks), "doc_id", "token_ids"
    )
    encode = build_reference_encoder(ranks)
    assert [
        doc_id for doc_id, token_ids in actual if token_ids != encode(texts[doc_id])
    ] == []


def test_word_splitter_matches_split_pattern():
    """Split all short texts over one character per class, plus long texts, in a single buffer."""
    rng = random.Random(0)
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slé7! \n", repeat=length)
    ]
    texts += [
        "".join(rng.choices("'''stredvmlS  \t\xa0\x1c½数🙂", k=200)) for _ in range(500)
    ]
    words = word_splitter()(pa.array([text.encode() for text in texts])).to_pylist()
    find_matches = regex.compile(SPLIT_PATTERN).findall
    assert words == [[word.encode() for word in find_matches(text)] for text in texts]


@pytest.mark.parametrize(("max_words", "taken"), [(0, 0), (2, 1), (3, 3), (100, 3)])
def test_lexicon_selects_most_frequent_words_and_preserves_token_ids(
    spark, ranks, max_words, taken
):
    """Corpus word frequencies are 3, 2, 2 and 1; another repeated word exceeds the length limit."""
    long_word = " " + "z" * 32
    texts = [
        f" qwerp zorbl{long_word}",
        f" qwerp vlimm{long_word}",
        " qwerp zorbl vlimm onlyx",
    ]
    docs_df = create_documents_df(spark, texts)
    encode = build_reference_encoder(ranks)
    lexicon = build_lexicon(docs_df, ranks, max_words)
    assert dict(zip(lexicon.words.to_pylist(), lexicon.token_ids.to_pylist())) == {
        word.encode(): encode(word) for word in [" qwerp", " zorbl", " vlimm"][:taken]
    }
    actual = collect_sorted_rows(
        bpe.encode(docs_df, ranks, lexicon), "doc_id", "token_ids"
    )
    assert actual == list(enumerate(map(encode, texts)))


def test_replaces_invalid_utf8_bytes(spark, ranks):
    # Deliberately invalid: a lone continuation byte, a truncated sequence, an overlong encoding.
    invalid_texts = [b"a\x80b", b"cut \xe6\x95", b"\xc0\xaf's"]
    literals = ", ".join(
        f"({doc_id}, X'{text.hex()}')" for doc_id, text in enumerate(invalid_texts)
    )
    docs_df = spark.sql(
        f"SELECT col1 AS doc_id, CAST(col2 AS string) AS text FROM VALUES {literals}"
    )
    expected = [
        build_reference_encoder(ranks)(text.decode(errors="replace"))
        for text in invalid_texts
    ]
    assert collect_sorted_rows(
        bpe.encode(docs_df, ranks), "doc_id", "token_ids"
    ) == list(enumerate(expected))


@pytest.mark.parametrize("seed", range(20))
def test_merge_replay_matches_tiktoken_on_random_vocabulary(seed):
    """In a random vocabulary, merges enable lower-ranked merges and some tokens are unreachable."""
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randrange(2, 6))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *merged_tokens]
        )
    }
    words = [bytes(rng.choices(b"ab", k=rng.randrange(1, 25))) for _ in range(200)]
    encode = build_reference_encoder(ranks)
    token_ids = replay_merges(words, ranks, build_pair_table(ranks))
    assert token_ids.to_pylist() == [encode(word.decode()) for word in words]


def test_handles_edge_case_inputs_and_invalid_token_ids(spark, ranks):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, "!"), (None, "!")]),
        "token_ids",
    )
    assert collect_sorted_rows(bpe.encode(docs_df, ranks), "token_ids") == [
        ([0],),
        ([0],),
    ]
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), ranks), ranks).collect()
        == []
    )
    assert collect_sorted_rows(
        bpe.encode(create_documents_df(spark, [None]), ranks), "token_ids"
    ) == [([],)]
    token_id_rows = enumerate([None, [], [0, 1], [0, None], [-7], [10**6]])
    decoded_df = bpe.decode(
        create_df(spark, "n int, token_ids array<int>", token_id_rows), ranks
    )
    assert collect_sorted_rows(decoded_df, "n", "decoded_bytes") == list(
        enumerate([None, b"", b'!"', None, None, None])
    )


def test_round_trip_digests_match_reference_on_supplied_documents(spark, ranks):
    data_dir = get_data_dir("sf0.01")
    encode = build_reference_encoder(ranks)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = encode(text)
        payloads = (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, data_dir)) == expected
