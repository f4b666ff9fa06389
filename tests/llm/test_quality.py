"""Tests for the additive model on known functions and the quality classifier on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from footfall.llm.additive_model import BoostingConfig, fit_additive_model
from footfall.llm.quality import (
    FEATURES,
    filter_by_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from footfall.llm.queries import is_held_out, quality_scores
from footfall.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_text,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    baseline_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    baseline_accuracy, pairwise_accuracy = (
        ((model.probability(features) > 0.5) == labels)[4000:].mean()
        for model in (baseline_model, pairwise_model)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and baseline_accuracy < 0.6
        and pairwise_accuracy > 0.9
    )


def test_main_effect_learns_non_monotonic_function():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 2))
    model = fit_additive_model(features, (abs(features[:, 0]) < 0.4).astype(float))
    assert model.probability(np.array([[-0.9, 0], [0, 0], [0.9, 0]])) == pytest.approx(
        [0, 1, 0], abs=0.1
    )


def test_features_match_expected_values_and_are_batch_independent():
    text = "Go go 12!\n\nGo go 12!\nand é|"
    features = dict(zip(FEATURES, extract_text_features(pa.array([text]))[0]))
    ratios = {
        "upper_case": 2 / 29,
        "digits": 4 / 29,
        "symbols": 1 / 29,
        "non_ascii": 2 / 29,
        "commonest_word": 4 / 8,
    }
    expected = {
        **ratios,
        "log_words": math.log(9),
        "distinct_words": 4 / 8,
        "repeated_pairs": 2 / 8,
    }
    expected |= {"finished_lines": 2 / 3, "repeated_lines": 1 / 3}
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    unbatched = np.vstack(
        [
            extract_text_features(pa.array([text], pa.string()))
            for text in EDGE_CASE_TEXTS
        ]
    )
    assert (
        np.isfinite(unbatched).all()
        and (
            extract_text_features(pa.array(["before", *EDGE_CASE_TEXTS])[1:])
            == unbatched
        ).all()
    )


def test_scores_edge_cases_and_filters_low_quality_documents(spark):
    rng = random.Random(0)
    # Deliberately corrupt every odd-numbered text to create low-quality examples.
    texts = [
        random_text(rng, 60).replace(" ", "$$$ " if doc_id % 2 else " ")
        for doc_id in range(200)
    ]
    edge_case_rows = [
        *((1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, random_text(rng, 100_000)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*texts, *edge_case_rows, (0, texts[0])])
    ).withColumn("score", lit("mine"))
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(150)),
        (None, 1),
        (3, None),
        (4, 0),
        (6, 9),
        (5000, 1),
    ]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=60
    )

    scores = {
        row["doc_id"]: row["score"]
        for row in collect_sorted_rows(score_quality(docs, model))
    }
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1000] == scores[1001]
    )
    filtered = collect_sorted_rows(
        filter_by_quality(docs, model).filter("doc_id < 1000")
    )
    assert [(row["doc_id"], row["score"]) for row in filtered] == [
        (doc_id, "mine") for doc_id in [0, *range(0, 200, 2)]
    ]
    assert_clashing_columns_kept(filtered)


def test_score_defaults_to_one_half_without_training_data(spark):
    non_empty_df = make_documents(spark, ["a text"])
    empty_df = make_documents(spark, [])
    for docs, labels in [(non_empty_df, []), (empty_df, [(0, 1)])]:
        model = train_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        assert (
            score_quality(non_empty_df, model).first().score == 0.5
            and score_quality(empty_df, model).count() == 0
        )


def test_predicts_held_out_labels_without_leakage(spark, small_shop, tmp_path):
    scored = collect_sorted_rows(quality_scores(spark, small_shop))
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_shop, "labels")
    }
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    ]
    recalls = [
        np.mean(
            [predicted == label for label, predicted in pairs if label == target_class]
        )
        for target_class in (0, 1)
    ]
    assert np.mean(recalls) > 0.85 and recalls[1] > 0.97

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, small_shop, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_shop, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == scored
