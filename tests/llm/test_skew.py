"""Tests that hot keys do not overload a single task and that scan-only operators do not shuffle."""

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    conv,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from footfall.llm.additive_model import AdditiveModel
from footfall.llm.byte_bpe import encode_texts
from footfall.llm.decontamination import decontaminate
from footfall.llm.licenses import scan_licenses
from footfall.llm.quality import filter_by_quality
from footfall.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from footfall.llm.sharding import rebalance, write_shards
from footfall.llm.simhash import drop_near_duplicates, near_duplicate_groups
from footfall.llm.substrings import find_repeats
from footfall.llm.surrogates import replace_entities
from footfall.llm.token_files import write_token_files
from footfall.llm.tokens import vocabulary_path
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import read_table
from tests.measures import measure_shuffle

ROWS = 12_000


def skewed_corpus(spark) -> DataFrame:
    """Build 13-word texts ending in a synthetic email. A third are identical, and half of those share a doc_id."""
    text_seed = when(col("id") % 3 == 0, 0).otherwise(col("id"))

    def generate_word(position: Column) -> Column:
        return conv(pmod(xxhash64(text_seed, position), lit(36**4)), 10, 36)

    words = transform(sequence(lit(1), lit(13)), generate_word)
    text = concat(array_join(words, " "), lit("@example.org"))
    doc_id = when(col("id") % 6 == 0, 0).otherwise(col("id"))
    return spark.range(0, ROWS, 1, 8).select(doc_id.alias("doc_id"), text.alias("text"))


def shards(docs: DataFrame) -> DataFrame:
    output_dir = scratch_folder(docs.sparkSession, "shards")
    return write_shards(
        docs, output_dir, rebalance(docs, output_dir, 12), file_bytes=20_000
    )


def token_files(docs: DataFrame) -> DataFrame:
    return write_token_files(
        docs,
        scratch_folder(docs.sparkSession, "ids"),
        vocabulary_path(WORD_TOKENIZER_FILE),
        1,
    )


def surrogates(docs: DataFrame) -> DataFrame:
    return replace_entities(docs, b"a key for the test")


def repeats(docs: DataFrame) -> DataFrame:
    return find_repeats(docs, pieces_per_shard=2000)


@pytest.mark.parametrize("operator", [repeats, surrogates, shards, token_files])
def test_hot_key_does_not_skew_shuffle(spark, operator):
    assert 0 < measure_shuffle(operator, skewed_corpus(spark)).most_rows < ROWS / 10


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_duplicate_fingerprints_do_not_skew_shuffle(spark, operator):
    # Limit the distinct texts: each shuffles 64 fingerprint variants, which would mask skew from the duplicates.
    mostly_duplicates = skewed_corpus(spark).filter("doc_id % 3 = 0 OR doc_id < 300")
    assert 0 < measure_shuffle(operator, mostly_duplicates).most_rows < ROWS / 10


def test_scan_only_operators_do_not_shuffle_documents(spark, tiny_shop):
    docs = read_table(spark, tiny_shop, "documents")
    docs = decontaminate(
        filter_by_quality(docs, AdditiveModel(0, [])),
        read_table(spark, tiny_shop, "benchmark"),
    )
    encoded = encode_texts(scan_licenses(docs), vocabulary_path(BYTE_RANKS_FILE))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
