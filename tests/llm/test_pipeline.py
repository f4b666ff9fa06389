"""Tests for each stage of the corpus pipeline, using a corpus with injected test cases."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from footfall.llm.byte_bpe import read_ranks
from footfall.llm.queries import BYTE_RANKS_FILE
from footfall.llm.tokens import vocabulary_path
from footfall.sources.tables import read_table, replace_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_text,
    collect_sorted_rows,
    with_clashing_columns,
)

# Synthetic address, not real PII.
EMAIL_ADDRESS = "someone@example.org"


def write_tables(spark, data_dir, rows, labels, items):
    docs = with_clashing_columns(
        make_documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_documents(spark, items).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def run_stages(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = replace_table(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        results.append(collect_sorted_rows(docs))
    return results


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_texts = [random_text(rng, rng.randint(200, 400)) for _ in range(60)]
    benchmark_text = random_text(rng, 25)
    # Deliberately corrupt these texts so the quality filter drops them.
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:40]]
    injected = {
        100: clean_texts[0],
        101: clean_texts[1].replace(" ", "  ", 1),
        102: f"{random_text(rng, 300)} {benchmark_text}",
    }
    injected[103] = f"{random_text(rng, 300)} {EMAIL_ADDRESS}"
    rows = [*clean_texts, *low_quality_texts, *injected.items()]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(5, 95)]
    stage_outputs = run_stages(
        spark, write_tables(spark, tmp_path, rows, labels, [benchmark_text])
    )
    filtered, deduplicated, decontaminated, pseudonymised, encoded = (
        {row["doc_id"]: row for row in output} for output in stage_outputs
    )

    assert list(filtered) == [*range(60), *injected]
    assert (
        list(deduplicated)
        == list(decontaminated)
        == list(pseudonymised)
        == list(encoded)
        == [*range(60), 102, 103]
    )
    assert [pseudonymised[doc_id]["text"] for doc_id in range(60)] == clean_texts
    assert pseudonymised[102]["text"] == injected[102].removesuffix(benchmark_text)
    assert (
        EMAIL_ADDRESS in decontaminated[103]["text"]
        and EMAIL_ADDRESS not in pseudonymised[103]["text"]
    )
    tokens = read_ranks(vocabulary_path(BYTE_RANKS_FILE))
    for doc_id, row in pseudonymised.items():
        assert row["n_chars"] == len(row["text"])
        assert (
            b"".join(map(tokens.get, encoded[doc_id]["token_ids"]))
            == row["text"].encode()
        )


def test_edge_case_rows_pass_through_every_stage(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(1), 50_000),
        (None, f"no id, but {EMAIL_ADDRESS}"),
        (3, "one"),
    ]
    filtered, *cleaned, encoded = run_stages(
        spark, write_tables(spark, tmp_path, rows, [(None, None)], [None, ""])
    )
    # Deduplication drops three rows: two of the three texts with no words, and the duplicate row.
    assert len(filtered) == len(rows) and {
        len(output) for output in [*cleaned, encoded]
    } == {len(rows) - 3}
    assert cleaned[-1][1]["text"] is None and all(row["round_trips"] for row in encoded)
    assert_clashing_columns_kept(cleaned[-1])


def test_handles_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )


def test_retains_most_documents_in_realistic_corpus(spark, tiny_shop):
    result = collect_sorted_rows(corpus_pipeline.run(spark, tiny_shop))
    assert len(result) / read_table(
        spark, tiny_shop, "documents"
    ).count() == pytest.approx(0.8, abs=0.12)
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in result
    )
