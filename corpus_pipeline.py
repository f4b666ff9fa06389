"""Training corpus pipeline: filter, clean and tokenize the ``documents`` table.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All stages except the last preserve their
input columns, and every stage accepts an empty DataFrame.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from footfall.llm.byte_bpe import encode_texts
from footfall.llm.columns import unique_column_name
from footfall.llm.decontamination import decontaminate
from footfall.llm.quality import filter_by_quality
from footfall.llm.queries import (
    BYTE_RANKS_FILE,
    train_quality_model_with_holdout,
    get_surrogate_key,
    token_digests,
)
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.surrogates import replace_entities
from footfall.llm.tokens import vocabulary_path
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return filter_by_quality(docs, train_quality_model_with_holdout(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form one cluster, as do texts without words."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that contain nothing else. Nulls are preserved."""
    return _apply_text_transform(
        docs, partial(decontaminate, items=read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and nulls are preserved."""
    return _apply_text_transform(
        docs, partial(replace_entities, key=get_surrogate_key(spark), report=None)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, their digests and a round-trip check. Null text is treated as empty."""
    hashed = docs.select(
        "doc_id", "text", sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    encoded = encode_texts(
        hashed, vocabulary_path(BYTE_RANKS_FILE), ["doc_id", "text_sha256"], decode=True
    )
    digests = encoded.select("doc_id", "token_ids", *token_digests(), "text_sha256")
    return digests.withColumn(
        "round_trips", col("decoded_sha256") == col("text_sha256")
    ).drop("text_sha256")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii_surrogates", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and update ``n_chars``, if present, for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    length = F.length("text")
    old_len = unique_column_name(docs, "length")
    n_chars = when(
        length != col(old_len), length.cast(docs.schema["n_chars"].dataType)
    ).otherwise(col("n_chars"))
    return (
        transform(docs.withColumn(old_len, length))
        .withColumn("n_chars", n_chars)
        .drop(old_len)
    )
