"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    read_ranks,
    serialise_model,
)
from footfall.llm.queries import BYTE_RANKS_FILE, byte_bpe_round_trip
from footfall.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    digest,
    make_documents,
    random_text,
    collect_sorted_rows,
    texts_by_id,
    with_clashing_columns,
)

SPACES = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
EDGE_CASE_TEXT = st.text(
    st.sampled_from([*"  \n\nas't1.é", *SPACES])
    | st.characters(exclude_categories=["Cs", "Cn"])
)


def build_tokenizers(vocab_file):
    tokens = read_ranks(vocabulary_path(vocab_file))
    ranks = {token: rank for rank, token in tokens.items()}
    reference = tiktoken.Encoding(
        vocab_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(serialise_model(tokens)), reference


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    return build_tokenizers(request.param)


def assert_tokenizers_agree(tokenizers, texts):
    tokenizer, reference = tokenizers
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=3))
def test_encoding_matches_tiktoken_for_arbitrary_text(pair, texts):
    assert_tokenizers_agree(pair, texts)


def test_encoding_matches_tiktoken_for_every_vocabulary_entry(pair):
    assert_tokenizers_agree(
        pair, [token.decode(errors="ignore") for token in pair[1].token_byte_values()]
    )


def test_edge_case_rows_round_trip(spark):
    path, (_, reference) = vocabulary_path(BYTE_RANKS_FILE), build_tokenizers(
        BYTE_RANKS_FILE
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(0), 100_000),
        " " * 5000,
        (None, "no id"),
        (3, "one"),
    ]
    actual = collect_sorted_rows(
        decode_ids(
            encode_texts(with_clashing_columns(make_documents(spark, texts)), path),
            path,
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        text = row["text"] or ""
        assert (
            row["token_ids"] == reference.encode_ordinary(text)
            and row["decoded"] == text.encode()
        )
    assert_clashing_columns_kept(actual)


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [50_256], [10**9]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    actual = collect_sorted_rows(decode_ids(df, vocabulary_path(BYTE_RANKS_FILE)))
    assert [row["decoded"] for row in actual] == [b"ab", b""] + [None] * 5


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        encode_texts(
            make_documents(spark, []), vocabulary_path(BYTE_RANKS_FILE)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="256"):
        serialise_model({0: b"a"})


def test_query_matches_tiktoken(spark, small_shop):
    _, reference = build_tokenizers(BYTE_RANKS_FILE)
    actual = collect_sorted_rows(byte_bpe_round_trip(spark, small_shop))
    for row, text in zip(actual, texts_by_id(small_shop).values(), strict=True):
        token_ids = reference.encode_ordinary(text)
        assert list(row.values())[1:] == [
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(text),
        ]
