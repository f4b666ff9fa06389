"""ML model tests: holdout accuracy against simple baselines, no data leakage, and valid output on edge cases."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from footfall.functions.clock import DAY, start_of_day, add_seconds
from footfall.models import (
    anomalies,
    forecast,
    session_gap,
    session_outcomes,
    suggestions,
    users,
)
from footfall.operators.gaps import gap_session_table
from footfall.operators.moves import product_moves
from footfall.plans import learning
from footfall.plans.inputs import category_events, user_events
from footfall.plans.learning import EVENT_CUTOFF, VERDICT_CUTOFF
from footfall.plans.sql_parts import LABELLED, MOVES, SESSIONS, usable_rows_sql
from footfall.schema import START
from footfall.sources.tables import read_table
from tests.awkward_tables import USERS
from tests.builders import MIDNIGHT, event, events, values
from tests.comparison import run_sql

CUTOFF = datetime.combine(EVENT_CUTOFF, datetime.min.time())
SESSION_KEY = ["user_id", "category", START]


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def result(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def weighted_densities(log_gaps: np.ndarray, weight, mean, sd) -> np.ndarray:
    weight, mean, sd = (np.array(param)[:, None] for param in (weight, mean, sd))
    return weight / sd * np.exp(-((log_gaps - mean) ** 2) / (2 * sd**2))


def refit_mixture(log_gaps: np.ndarray, responsibilities: np.ndarray) -> tuple:
    mean = [np.average(log_gaps, weights=resp) for resp in responsibilities]
    sd = [
        max(0.1, np.average((log_gaps - mu) ** 2, weights=resp) ** 0.5)
        for mu, resp in zip(mean, responsibilities)
    ]
    return responsibilities.mean(axis=1), mean, sd


def test_session_gap_mixture_converges_on_raw_event_gaps(spark, small_shop):
    category_gaps = sql_to_pandas(
        small_shop,
        f"""SELECT category, epoch(event_time - lag(event_time) OVER (
                PARTITION BY user_id, category ORDER BY event_time)) AS pause FROM {usable_rows_sql()} QUALIFY pause > 0""",
    ).groupby("category")["pause"]
    fits = result(learning.learn_session_gap, spark, small_shop)
    assert set(fits.category) == {
        name
        for name, gaps in category_gaps
        if min((gaps <= 300).sum(), (gaps > 300).sum()) >= 20
    }
    for fit in fits.itertuples():
        gaps = category_gaps.get_group(fit.category).to_numpy()
        log_gaps = np.log(gaps)
        model = (
            (fit.short_weight, 1 - fit.short_weight),
            (fit.short_mean, fit.long_mean),
            (fit.short_sd, fit.long_sd),
        )
        densities = weighted_densities(log_gaps, *model)
        refits = refit_mixture(
            log_gaps, np.array([gaps <= 300, gaps > 300])
        ), refit_mixture(log_gaps, densities / densities.sum(axis=0))
        fitted_ll, split_ll, next_step_ll = (
            np.log(weighted_densities(log_gaps, *m).sum(axis=0)).mean()
            for m in (model, *refits)
        )
        assert fit.pauses == len(gaps)
        assert split_ll <= fitted_ll and next_step_ll - fitted_ll < 1e-5
        short_density, long_density = weighted_densities(
            np.log([fit.gap_seconds]), *model
        )
        assert (
            short_density == pytest.approx(long_density)
            and fit.short_mean < np.log(fit.gap_seconds) < fit.long_mean
        )


def test_learned_gap_lies_between_two_fixed_intervals(spark):
    times = np.cumsum([10, 1000] * 21).tolist()
    (fit,) = session_gap.learn_session_gap(events(spark, 0, *times, *times)).collect()
    assert (fit.pauses, fit.short_sd, fit.long_sd, fit.gap_seconds) == (
        42,
        0.1,
        0.1,
        pytest.approx(100),
    )


def test_duration_model_beats_geometric_mean_baseline(spark, small_shop):
    sessions = sql_to_pandas(small_shop, f"SELECT * FROM {SESSIONS}")
    predicted = result(learning.predict_session_duration, spark, small_shop).merge(
        sessions, on=SESSION_KEY
    )
    assert len(predicted) == (sessions[START] >= CUTOFF).sum()
    assert (predicted.session_duration == predicted.seconds).all() and (
        predicted.predicted_seconds >= 1
    ).all()
    actual = np.log(predicted.seconds)
    baseline = np.log(sessions.seconds[sessions[START] < CUTOFF]).mean()
    assert ((np.log(predicted.predicted_seconds) - actual) ** 2).mean() / (
        (baseline - actual) ** 2
    ).mean() < 0.95


def test_cart_model_beats_base_rate(spark, small_shop):
    label_sql = (
        f"coalesce(bool_or(event_type = 'cart_add' AND event_time > {START}), false)"
    )
    sessions = sql_to_pandas(
        small_shop,
        f"SELECT user_id, category, {START}, {label_sql} AS truth FROM {LABELLED} GROUP BY ALL",
    )
    predicted = result(learning.predict_session_cart, spark, small_shop).merge(
        sessions, on=SESSION_KEY
    )
    assert (
        len(predicted) == (sessions[START] >= CUTOFF).sum()
        and (predicted.carted == predicted.truth).all()
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(predicted.truth, probability, 1 - probability)).mean()

    assert (
        log_loss(predicted.probability)
        / log_loss(sessions.truth[sessions[START] < CUTOFF].mean())
        < 0.97
    )


@pytest.mark.parametrize(
    "model",
    [session_outcomes.predict_session_duration, session_outcomes.predict_session_cart],
)
def test_session_predictions_ignore_events_after_first_second(
    spark, awkward_shop, model
):
    now = (CUTOFF - MIDNIGHT).total_seconds() + 1200
    first_events = [event(now, user=user) for user in USERS]
    later_events = [
        event(now + delay, user=user, action="cart_add")
        for user in USERS
        for delay in (1, 200, 5000)
    ]
    full_df = (
        category_events(spark, awkward_shop)
        .drop("received_at")
        .union(events(spark, *first_events, *later_events))
    )
    truncated_df = full_df.where(
        col("event_time") <= add_seconds(start_of_day(EVENT_CUTOFF), 1200)
    )
    expected, actual = (
        {row[:3]: row[-1] for row in model(df, EVENT_CUTOFF).collect()}
        for df in (full_df, truncated_df)
    )
    assert len(actual) > 3 and actual == pytest.approx(
        {key: expected[key] for key in actual}, rel=1e-6
    )


def test_bot_classifier_has_high_auc_on_holdout_labels(spark, small_shop):
    scores = result(learning.classify_robots, spark, small_shop)
    assert sorted(scores.user_id) == sorted(
        sql_to_pandas(
            small_shop, f"FROM {usable_rows_sql(required='user_id')}"
        ).user_id.unique()
    )
    holdout = scores[scores.split == "test"].merge(
        sql_to_pandas(small_shop, "FROM robot_reviews")
    )
    bot_scores, human_scores = (
        holdout.robot_score[holdout.is_robot == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2 > 0.85


def test_bot_scores_ignore_holdout_labels(spark, awkward_shop):
    labels_df = read_table(spark, awkward_shop, "robot_reviews")
    flipped_df = labels_df.withColumn(
        "is_robot",
        col("is_robot") == (col("reviewed_at") < start_of_day(VERDICT_CUTOFF)),
    )
    original_scores, flipped_scores = (
        users.classify_bots(
            user_events(spark, awkward_shop), df, VERDICT_CUTOFF
        ).collect()
        for df in (labels_df, flipped_df)
    )
    splits = {row.user_id: row.split for row in original_scores}
    assert [splits[user] for user in ("crawler", "", "2", "10")] == [
        "train",
        "test",
        "unlabelled",
        "unlabelled",
    ]
    assert {row[0]: row[2] for row in original_scores} == pytest.approx(
        {row[0]: row[2] for row in flipped_scores}
    )


def test_segments_have_lower_inertia_than_quartile_baseline(spark, small_shop):
    segmented = result(learning.segment_users, spark, small_shop).sort_values(
        "user_id", ignore_index=True
    )
    expected = sql_to_pandas(
        small_shop,
        f"""FROM (SELECT user_id, count(*) AS sessions, avg(seconds) AS mean_seconds FROM {SESSIONS} GROUP BY ALL)
            NATURAL JOIN (SELECT user_id, count(DISTINCT product) AS products,
                                 count(*) FILTER (event_type = 'cart_add') AS cart_adds FROM {usable_rows_sql()} GROUP BY ALL)
            ORDER BY user_id""",
    )
    pd.testing.assert_frame_equal(segmented.drop(columns="segment"), expected)
    log_features = np.log1p(expected.drop(columns="user_id"))
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(segmented.segment).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (nearest == segmented.segment).mean() > 0.98

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert (
        compute_inertia(segmented.segment)
        / compute_inertia(pd.qcut(points.sum(axis=1), 4, labels=False))
        < 1
    )


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, kinds):
    expected = [
        (f"{segment}{suffix}", segment) for segment in range(kinds) for suffix in "ab"
    ]
    rows = [
        event(1000 * visit, user=user)
        for user, segment in expected
        for visit in range(segment + 1)
    ]
    assert (
        values(users.segment_users(events(spark, *rows)), "user_id", "segment")
        == expected
    )


def test_recommendations_beat_popularity_baseline(spark, small_shop):
    interactions = sql_to_pandas(
        small_shop, f"FROM {usable_rows_sql(required='user_id, product')}"
    )
    train = interactions[interactions.event_time < CUTOFF]
    history, holdout = (
        df.groupby("user_id")["product"].agg(set)
        for df in (train, interactions[interactions.event_time >= CUTOFF])
    )
    popular = (
        train.groupby("product")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recommendations = (
        result(learning.recommend_products, spark, small_shop)
        .groupby("user_id")["product"]
        .agg(set)
    )
    eval_users = holdout.index.intersection(history.index)
    hits = sum(bool(recommendations[user] & holdout[user]) for user in eval_users)
    baseline_hits = sum(
        bool(set([p for p in popular if p not in history[user]][:5]) & holdout[user])
        for user in eval_users
    )
    assert hits / baseline_hits > 1.5


def test_recommends_five_unseen_products_per_user_or_all_remaining(spark, awkward_shop):
    train = sql_to_pandas(
        awkward_shop,
        f"FROM {usable_rows_sql(required='user_id, product')} WHERE event_time < '{EVENT_CUTOFF}'",
    )
    recommendations = result(learning.recommend_products, spark, awkward_shop)
    for user, seen in train.groupby("user_id")["product"]:
        unseen = set(train["product"]) - set(seen)
        user_recs = recommendations[recommendations.user_id == user]
        assert set(user_recs["product"]) <= unseen and user_recs["product"].is_unique
        assert sorted(user_recs.pick_rank) == list(range(1, min(5, len(unseen)) + 1))


def test_recommends_the_only_unseen_product(spark):
    crawler_events = [event(0, f"p{index}", user="crawler") for index in range(50)]
    other_events = [event(0, "p1", user="a"), event(0, "rare", None, user="a")]
    recommendations_df = suggestions.recommend_products(
        events(spark, *crawler_events, *other_events)
    )
    assert values(recommendations_df.where("user_id = 'crawler'")) == [
        ("crawler", 1, "rare")
    ]


def test_next_product_model_beats_transition_frequency_baseline(spark, small_shop):
    transitions = sql_to_pandas(small_shop, f"FROM {MOVES}")
    transition_counts = (
        transitions[transitions.move_time < CUTOFF]
        .groupby(["from_product", "to_product"])
        .size()
    )
    baseline = set(
        transition_counts.sort_values(ascending=False, kind="stable")
        .groupby("from_product")
        .head(3)
        .index
    )
    predicted = result(learning.predict_next_product, spark, small_shop)
    assert (
        len(predicted)
        == len(predicted.merge(transitions))
        == (transitions.move_time >= CUTOFF).sum()
    )
    assert all(
        len(candidates) == len(set(candidates)) == 3 for candidates in predicted.guesses
    )
    hits = sum(row.to_product in row.guesses for row in predicted.itertuples())
    assert (
        hits
        / sum(
            (row.from_product, row.to_product) in baseline
            for row in predicted.itertuples()
        )
        > 1.05
    )


def test_next_product_predictions_ignore_target_and_future_events(spark):
    now = (CUTOFF - MIDNIGHT).total_seconds()
    history = [
        event(0, "a"),
        event(10, "b"),
        event(20, "c"),
        event(now - 10, "a"),
        event(now - 5, "b"),
    ]
    for future in (
        [event(now, "a")],
        [event(now, "x"), event(now + 1, "b"), event(now + 2, "x")],
    ):
        predicted_df = suggestions.predict_next_product(
            product_moves(events(spark, *history, *future)), EVENT_CUTOFF
        )
        assert values(predicted_df, "move_time", "guesses")[0] == (now, ["c", "a"])


def test_next_product_model_predicts_crawler_that_never_backtracks(spark):
    now = (CUTOFF - MIDNIGHT).total_seconds()
    pages = np.cumsum(np.random.default_rng(0).integers(1, 4, 1000)) % 10
    crawler_df = events(
        spark,
        *(event(now - 900 + second, f"p{page}") for second, page in enumerate(pages)),
    )
    predicted = suggestions.predict_next_product(
        product_moves(crawler_df), EVENT_CUTOFF
    ).collect()
    assert len(predicted) == 100 and all(
        row.to_product in row.guesses for row in predicted
    )


def test_forecast_beats_seasonal_naive_baseline(spark, small_shop):
    hour_sql = f"date_trunc('hour', {START})"
    hourly_counts = sql_to_pandas(
        small_shop,
        f"SELECT category, {hour_sql} AS hour_start, count(*) AS n FROM {SESSIONS} GROUP BY ALL",
    )
    predicted = result(learning.forecast_hourly_sessions, spark, small_shop)
    lagged_counts = hourly_counts.assign(
        hour_start=hourly_counts.hour_start + pd.Timedelta(weeks=1)
    )
    actual, last_week = (
        predicted.merge(counts, how="left").n.fillna(0)
        for counts in (hourly_counts, lagged_counts)
    )
    assert (
        len(predicted)
        == 168 * hourly_counts.category[hourly_counts.hour_start < CUTOFF].nunique()
    )
    assert (predicted.sessions == actual).all() and (predicted.forecast >= 0).all()
    assert ((predicted.forecast - actual) ** 2).sum() / (
        (last_week - actual) ** 2
    ).sum() < 0.85


def test_forecast_ignores_events_in_forecast_horizon(spark, awkward_shop):
    full_df = category_events(spark, awkward_shop)
    train_df = full_df.where(col("event_time") < start_of_day(EVENT_CUTOFF))
    full_forecast, train_only_forecast = (
        values(
            forecast.forecast_hourly_sessions(gap_session_table(df), EVENT_CUTOFF).drop(
                "sessions"
            )
        )
        for df in (full_df, train_df)
    )
    assert full_forecast and full_forecast == train_only_forecast


def test_category_with_only_old_history_gets_lower_nonzero_forecast(spark):
    days_by_category = {"old": range(-100, -93), "recent": range(-7, 0)}
    rows = [
        event(day * DAY, category=category)
        for category, days in days_by_category.items()
        for day in days
    ]
    forecast_df = forecast.forecast_hourly_sessions(
        gap_session_table(events(spark, *rows)), MIDNIGHT.date()
    )
    (_, old), (_, recent) = values(forecast_df.groupBy("category").sum("forecast"))
    assert 1 < old < recent and old + recent == pytest.approx(7)


def test_segmentation_raises_when_not_converged(spark, small_shop, monkeypatch):
    monkeypatch.setattr(users, "_MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        learning.segment_users(spark, small_shop)


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def build_session(user: str, interval: int, actions: list[str]) -> list[tuple]:
        return [
            event(index * interval, user=user, action=action)
            for index, action in enumerate(actions)
        ]

    browse = ["open_page", "zoom_photo"]
    rows = [
        row
        for i in range(60)
        for row in build_session(f"u{i}", 20 + i % 20, browse * (2 + i % 3))
    ]
    rows += (
        build_session("fast", 1, browse * 75)
        + build_session("long", 30, browse * 200)
        + build_session("odd_mix", 30, [None] * 6)
    )
    scored = (
        anomalies.score_session_anomalies(events(spark, *rows))
        .orderBy(desc("score"))
        .collect()
    )
    assert len(scored) == 63 and all(row.reason == row.user_id for row in scored[:3])
    assert {row.reason for row in scored[3:]} == {"typical"}


@pytest.mark.parametrize(
    "query",
    [learning.segment_users, learning.predict_next_product, learning.unusual_sessions],
)
def test_edge_case_rows_produce_no_nulls(spark, awkward_shop, query):
    output = result(query, spark, awkward_shop)
    assert len(output) and not output.isna().any(axis=None)
