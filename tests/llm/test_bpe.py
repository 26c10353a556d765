import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wardcast.llm import bpe, queries, word_cache
from wardcast.llm.word_cache import SPLIT_PATTERN, WordCache, vocabulary_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(vocabulary_path(queries.RANKS_FILE)).read_bytes().splitlines()
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_text_dir"])
def test_round_trip_matches_tiktoken(spark, request, folder, expected_ids):
    def expected_summary(text):
        ids = expected_ids(text)
        parts = (" ".join(map(str, ids)), text or "")
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    data_dir = request.getfixturevalue(folder)
    result = queries.bpe_round_trip(spark, data_dir)
    assert "Exchange" not in get_executed_plan(result)
    expected = {
        row["doc_id"]: expected_summary(row["text"])
        for row in read_sample_rows(data_dir)
    }
    assert {row[0]: row[1:] for row in result.collect()} == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text(" \n\t\u00a0\u2003\x85'stlabe1.é漢🙂", max_size=30), max_size=6)
)
def test_batched_texts_are_encoded_independently(vocabulary, expected_ids, texts):
    ids = WordCache(vocabulary.encode).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=70), min_size=1, max_size=5),
)
def test_merge_order_matches_tiktoken_for_arbitrary_ranks(tokens, words):
    ranks = BYTE_RANKS | {token.encode(): 256 + n for n, token in enumerate(tokens)}
    ids = bpe.Vocabulary(ranks).encode(pa.array(words, pa.large_binary()))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), words))


def test_tied_pairs_merge_leftmost_first():
    ids = bpe.Vocabulary(BYTE_RANKS | {b"aa": 256}).encode(
        pa.array([b"aaaaa"], pa.large_binary())
    )
    assert ids.to_pylist() == [[256, 256, ord("a")]]


def test_encodes_very_long_word(vocabulary, expected_ids):
    text = "".join(filter(str.isalpha, generate_text(0, 2_000)))
    assert WordCache(vocabulary.encode).encode(pa.array([text])).to_pylist() == [
        expected_ids(text)
    ]


def test_full_cache_does_not_change_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 2_000)
    monkeypatch.setattr(word_cache, "SLICE_BYTES", 500)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 7, 40) for n in range(30))]
    ids = WordCache(vocabulary.encode).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [999], [0xC3], [257]]
    df = table(spark, "n int, token_ids array<int>", list(enumerate(id_lists)))
    decoded = (
        bpe.decode(df, bpe.Vocabulary(BYTE_RANKS | {b"ab": 257})).orderBy("n").collect()
    )
    assert [row.decoded for row in decoded] == [b"hi", b"", *[None] * 5, b"\xc3", b"ab"]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_clashing_columns(create_documents_df(spark, [(None, "a"), (None, "a")]))
    result = bpe.decode(
        bpe.encode(docs, bpe.Vocabulary(BYTE_RANKS)), bpe.Vocabulary(BYTE_RANKS)
    )
    assert result.columns == [*docs.columns, "token_ids", "decoded"]
    assert get_executed_plan(result).count("bpe_ids(") == 1
    assert [row[-2:] for row in result.collect()] == [([97], b"a")] * 2
    assert (
        bpe.encode(create_documents_df(spark, []), bpe.Vocabulary(BYTE_RANKS)).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
