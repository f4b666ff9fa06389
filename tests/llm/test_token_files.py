"""Tests for packed token files: lossless round trips, block layout, and parity with the reference tokenizer."""

import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from footfall.llm.queries import WORD_TOKENIZER_FILE, packed_token_files
from footfall.llm.token_files import TokenFile, read_token_files, write_token_files
from footfall.llm.tokens import (
    JsonTokenizer,
    TokenCache,
    to_arrow_id_lists,
    vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_sorted_rows,
    texts_by_id,
    with_clashing_columns,
)
from tests.settings import temporary_settings

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"ab'sS.,!#-_1 \ń̸é<", "<|endoftext|>"]) | st.text(max_size=2)
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def by_word():
    return JsonTokenizer(
        Path(vocabulary_path(WORD_TOKENIZER_FILE)).read_bytes(), by_word=True
    )


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.floats(0, 1),
    st.sampled_from([0.01, 0.5, 0.9, 1.0]),
)
def test_blocks_round_trip(size, bit_width, outlier_fraction, percentile):
    rng = np.random.default_rng(size)
    values = rng.integers(
        0,
        np.where(
            rng.random(size) < outlier_fraction,
            2 ** rng.integers(0, 33, size),
            2**bit_width,
        ),
    )
    packed, block_sizes = pack_blocks(values, percentile)
    assert len(packed) == block_sizes.sum()
    assert (
        unpack_blocks(packed, np.cumsum(block_sizes) - block_sizes)[:size].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_exception_without_changing_bit_width():
    values = 1000 + np.arange(BLOCK_SIZE) % 8
    values[5] = 1000 + (300 << 3) + 5
    packed, _ = pack_blocks(values)
    assert struct.unpack_from("<IBBB", packed) == (1000, 3, 1, 2)
    assert struct.unpack("<BH", packed[7 + 3 * 16 :]) == (5, 300)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT.map("".join), min_size=1, max_size=3))
def test_per_word_encoding_matches_full_text_encoding(library, by_word, texts):
    assert by_word.encode(pa.array(texts)).to_pylist() == [
        encode_text(library, text) for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding_for_latin_letters(
    library, by_word
):
    rng = random.Random(0)
    letters = [letter for letter in map(chr, range(0x300)) if letter.isalpha()]
    text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(20_000)
    )
    assert by_word.encode(pa.array([text])).to_pylist() == [encode_text(library, text)]


def test_token_cache_returns_correct_ids_when_full():
    cache_misses = []
    cache = TokenCache(
        lambda pieces: cache_misses.extend(pieces)
        or to_arrow_id_lists([[int(piece)] * 2 for piece in pieces]),
        max_bytes=300,
    )
    for _ in range(2):
        assert (
            cache(pa.array([b"%d" % n for n in range(50)] * 2)).to_pylist()
            == [[n, n] for n in range(50)] * 2
        )
    assert (cache_misses.count("0"), cache_misses.count("49")) == (1, 2)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, 40) for _ in range(30)),
    ]
    rows = [
        (None, "no id"),
        (-4, "negative"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rng.sample(rows, len(rows))))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            docs_df,
            str(tmp_path),
            vocabulary_path(name),
            7,
            by_word=name == WORD_TOKENIZER_FILE,
        )
    # Simulate an orphan file from a failed task. It is not in the manifest, so it must be ignored.
    (tmp_path / "tokens" / "00000000-000000-lost.pfor").write_bytes(b"half a file")
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [[*encode_text(tokenizer, text), 7] for _, text in rows]
    assert [(row.doc_id, row.token_ids) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start for row in actual] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()

    entry = manifest_df.orderBy(manifest_df.n_tokens.desc()).first()
    token_stream = sum(expected, [])
    token_file = TokenFile(str(tmp_path / "tokens" / entry.file))
    assert manifest_df.count() > 3
    for start, stop in [
        (0, 0),
        (BLOCK_SIZE, BLOCK_SIZE),
        (BLOCK_SIZE - 1, BLOCK_SIZE + 1),
        (1000, 5000),
        (0, entry.n_tokens),
    ]:
        assert (
            token_file.read(start, stop).tolist()
            == token_stream[entry.start + start : entry.start + stop]
        )


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    docs_df = make_documents(spark, ["a b c"] * 10)
    tokenizer_path = vocabulary_path(WORD_TOKENIZER_FILE)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert (
            write_token_files(
                docs_df, str(tmp_path), tokenizer_path, 1, tokens_per_file=10
            ).count()
            == 3
        )
    assert [
        row["start"]
        for row in collect_sorted_rows(read_token_files(spark, str(tmp_path)))
    ] == list(range(0, 40, 4))


def test_write_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    args = (
        make_documents(spark, []),
        str(tmp_path),
        vocabulary_path(WORD_TOKENIZER_FILE),
        1,
    )
    assert (
        write_token_files(*args).count()
        == read_token_files(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_query_matches_reference_tokenizer(spark, tiny_shop, library):
    offset = 0
    for row, text in zip(
        collect_sorted_rows(packed_token_files(spark, tiny_shop)),
        texts_by_id(tiny_shop).values(),
        strict=True,
    ):
        ids = [*encode_text(library, text), 1]
        assert list(row.values())[1:] == [
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        ]
        offset += len(ids)
