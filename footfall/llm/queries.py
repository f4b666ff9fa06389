"""Named queries that run each corpus operator over full tables. Each query takes ``(spark, data_dir)``.

For operators with large outputs, such as token ids or files, the query returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from footfall.llm.additive_model import AdditiveModel
from footfall.llm.byte_bpe import encode_texts
from footfall.llm.decontamination import find_contamination
from footfall.llm.licenses import scan_licenses
from footfall.llm.neighbours import find_nearest_neighbours
from footfall.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from footfall.llm.sharding import rebalance, record_size, write_shards
from footfall.llm.simhash import near_duplicate_groups
from footfall.llm.substrings import remove_repeats
from footfall.llm.surrogates import replace_entities
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokens import vocabulary_path
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
QUERY_SAMPLE_INTERVAL = 50

# Spark config entry for the surrogate secret key. The default key is public, so use it only for demos and testing.
SURROGATE_KEY_CONF = "spark.footfall.surrogates.secret"
_DEMO_SURROGATE_KEY = "footfall trial key"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest cosine neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key for generating surrogates from the session config, defaulting to the demo key."""
    return spark.conf.get(SURROGATE_KEY_CONF, _DEMO_SURROGATE_KEY).encode()


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report the number and types of entities replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        array_join(array_sort(array_distinct("replaced")), ",").alias("kinds"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions, with match counts and positions for the four common families."""
    match_starts = col("base_matches.first_word").cast("array<bigint>")
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .select("doc_id", "licenses.*")
        .select(
            "doc_id",
            "n_words",
            size(match_starts).cast("bigint").alias("n_base"),
            array_min(match_starts).alias("first_word"),
            array_max(match_starts).alias("last_word"),
            array_join(array_sort(array_distinct("base_matches.label")), ",").alias(
                "base_labels"
            ),
            array_join("labels", ",").alias("labels"),
            "score",
            array_join(array_sort(array_distinct("detections.label")), ",").alias(
                "prevailing_labels"
            ),
        )
    )


def packed_token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to packed files, then read back each document's start offset, token count and checksum."""
    folder = folder or scratch_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, vocabulary_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID, by_word=True
    )
    return read_token_files(spark, folder, as_bytes=True).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return zeroifnull(crc32(col("doc_id").cast("string"))) % 5 == 0


def train_quality_model_with_holdout(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the quality threshold."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model_with_holdout(docs, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards of roughly equal byte size and return their shard assignments.

    ``slot`` is the document's position within its shard.
    """
    folder = folder or scratch_folder(spark, "shards")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    slot_map = rebalance(docs, folder, NUM_SHARDS)
    return write_shards(docs, folder, slot_map).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and the ``decoded`` bytes."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into byte-level BPE ids and decode them again."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, vocabulary_path(BYTE_RANKS_FILE), ["doc_id"], decode=True
    ).select("doc_id", *token_digests())


REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents),
placed AS (SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
passages AS (
    SELECT doc, doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeats AS (SELECT doc, place FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc, place) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document.

    Return each document's total and removed word counts, and a digest of the remaining text.
    """
    # Normalise whitespace. The pattern matches every whitespace run except a single space.
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        col("n_repeated").alias("n_removed"),
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


QUERIES = (
    quality_scores,
    simhash_groups,
    repeated_passages,
    benchmark_contamination,
    personal_data_surrogates,
    license_scan,
    embedding_neighbours,
    byte_bpe_round_trip,
    packed_token_files,
    balanced_shards,
)
