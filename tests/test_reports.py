"""Edge-case tests for report calculations."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

import footfall
from footfall.plans.inputs import category_events
from footfall.plans.journeys import TOP_SESSION_PATHS_SQL
from footfall.reports.attribution import attribute_checkouts
from footfall.reports.audience import user_engagement
from footfall.reports.journeys import abandoned_carts, session_funnel
from footfall.reports.paths import top_session_paths
from footfall.reports.time_spent import ELAPSED_BUCKETS
from footfall.reports.traffic import hourly_time_spent, peak_concurrent_sessions
from footfall.schema import SESSION_SCHEMA
from tests.builders import at, event, events, values
from tests.comparison import assert_matches_sql


def sessions(spark, *rows: tuple[str, str, int, int]) -> DataFrame:
    return spark.createDataFrame(
        [(*keys, at(start), at(end), 1) for *keys, start, end in rows], SESSION_SCHEMA
    )


def sessions_with_durations(spark, *durations: int) -> DataFrame:
    """Build one session per duration, each with a distinct user and product."""
    df = sessions(
        spark,
        *((str(index), "c", 0, seconds - 1) for index, seconds in enumerate(durations)),
    )
    return df.withColumn("product", df.user_id)


def test_time_spent_is_weighted_by_event_or_session(spark):
    df = footfall.session_bounds(footfall.gap_sessions(events(spark, 0, 10, 20)))
    assert values(footfall.time_spent(df, ["user_id"])) == [("u", 63)]
    assert values(footfall.time_spent(df, ["user_id"], "session")) == [("u", 21)]
    with pytest.raises(ValueError, match="weighting"):
        footfall.time_spent(df, ["user_id"], "visit")


@pytest.mark.parametrize("exact", [True, False])
def test_median_of_even_count_returns_lower_value(spark, exact):
    assert values(
        footfall.median_session_duration(
            sessions_with_durations(spark, 30, 10), exact=exact
        )
    ) == [("c", 10)]


def test_time_bucket_boundaries(spark):
    df = sessions_with_durations(spark, 59, 60, 89, 90, 300, 301)
    assert values(footfall.user_time_buckets(df)) == [("c", 1, 2, 3)]
    assert values(footfall.user_time_buckets(df, ELAPSED_BUCKETS)) == [("c", 1, 4, 1)]
    assert values(footfall.user_time_buckets(sessions_with_durations(spark, 1))) == [
        ("c", 1, 0, 0)
    ]


def test_top_products_keep_ties(spark):
    top_df = footfall.top_products(sessions_with_durations(spark, 50, 50, 40, 30), n=2)
    assert values(top_df, "session_duration") == [(40,), (50,), (50,)]


def test_session_spanning_midnight_counts_in_both_days(spark):
    df = sessions(spark, ("a", "c", -10, 3600), ("b", "c", -5, -1))
    assert values(hourly_time_spent(df), "hour_start", "seconds") == [
        (-3600, 15),
        (0, 3600),
        (3600, 1),
    ]
    assert values(peak_concurrent_sessions(df), "peak_time", "peak_sessions") == [
        (-5, 2),
        (0, 1),
    ]


def test_active_seconds_do_not_double_count_overlapping_sessions(spark):
    df = sessions(spark, ("u", "b", 0, 99), ("u", "c", 10, 19), ("u", "a", 90, 189))
    assert values(
        user_engagement(df), "summed_seconds", "active_seconds", "top_category"
    ) == [(210, 190, "a")]


def test_funnel_steps_must_come_in_order(spark):
    paths = {
        "forward": ["open_page", "cart_add", "checkout"],
        "backward": ["cart_add", "open_page", "checkout"],
    }
    rows = [
        event(second, user=user, action=step)
        for user, path in paths.items()
        for second, step in enumerate(path)
    ]
    assert values(session_funnel(events(spark, *rows))) == [("c", 2, 2, 1, 1)]


def test_cart_is_abandoned_when_no_checkout_by_deadline(spark):
    carts = [event(0, user=user, action="cart_add") for user in ("in time", "too late")]
    carts += [
        event(1, user="just due", action="cart_add"),
        event(2, user="not yet due", action="cart_add"),
    ]
    checkouts = [
        event(86_400, "p", "other", "in time", "checkout"),
        event(86_401, user="too late", action="checkout"),
    ]
    catalog_df = spark.createDataFrame([], "product string, list_price decimal(10,2)")
    abandoned_df = abandoned_carts(events(spark, *carts, *checkouts), catalog_df)
    assert values(abandoned_df, "user_id", "list_price") == [
        ("just due", None),
        ("too late", None),
    ]


@pytest.mark.parametrize("n", [1, 3, 10])
def test_top_n_paths_match_reference_sql(spark, awkward_shop, n):
    top_df = top_session_paths(category_events(spark, awkward_shop), n)
    assert_matches_sql(
        top_df, awkward_shop, f"FROM ({TOP_SESSION_PATHS_SQL}) WHERE path_rank <= {n}"
    )


def test_equal_paths_group_regardless_of_splits_and_long_paths_are_not_truncated(spark):
    def build_session(user: str, interval: int, actions: list[str]) -> list[tuple]:
        return [
            event(index * interval, user=user, action=action)
            for index, action in enumerate(actions)
        ]

    long_prefix = ["x", "y"] * 5000
    rows = [
        *build_session("quick", 1, ["a", "b", "c"]),
        *build_session("slow", 250, ["a", "a", None, "a", "b", "b", "c"]),
    ]
    rows += [
        *build_session("joined", 9, ["a>b", "c"]),
        *build_session("z", 7, [*long_prefix, "z"]),
        *build_session("w", 99, [*long_prefix, "w"]),
    ]
    top_paths = values(
        top_session_paths(events(spark, *rows), n=2), "path_rank", "path", "sessions"
    )
    assert top_paths == [(1, "a>b>c", 3), (2, ">".join([*long_prefix, "w"]), 1)]


def test_checkout_is_attributed_to_sessions_in_lookback_window(spark):
    browsing = [event(second, category="early") for second in (-1100, -991)] + [
        event(-1001, category="too early")
    ]
    browsing += [event(second, category="around") for second in (-29, 200)] + [
        event(1, category="after")
    ]
    sales = [
        *[event(0, action="checkout")] * 2,
        event(0, "unpriced", action="checkout"),
        event(-9),
    ]
    prices = [("p", Decimal(100)), ("unpriced", None)]
    catalog_df = spark.createDataFrame(
        prices, "product string, list_price decimal(10,2)"
    )
    attributed_df = attribute_checkouts(
        events(spark, *browsing, *sales), catalog_df, look_back=1000
    )
    assert values(attributed_df) == [
        ("around", 1, 0, 0, 60),
        ("c", 1, 0, 100, 20),
        ("early", 1, 100, 0, 20),
    ]
