"""Property-based tests against pure Python reference implementations, using non-default settings."""

from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

import footfall
from footfall.operators.capped import capped_sessions
from footfall.operators.moves import product_moves
from footfall.operators.runs import count_steps, run_table
from footfall.schema import END, START
from tests.builders import event, events, values

# Each example runs a Spark job, so use only a few examples with many user timelines in each.
few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)

limits = st.sampled_from([60, 0, 1, 299, 3600, 20_000])
steps = st.tuples(
    st.sampled_from([1, 0, 2, 60, 61, 299, 300, 3599, 3600, 3601, 20_001]),
    st.sampled_from("aab"),
)
timelines = st.lists(st.lists(steps, min_size=1, max_size=25), min_size=20, max_size=20)


def build_user_timelines(
    user_deltas: list[list[tuple[int, str]]],
) -> dict[str, list[tuple[int, str]]]:
    """Accumulate time deltas into sorted (second, product) pairs for each user."""
    return {
        f"u{user:02}": sorted(
            (sum(delta for delta, _ in deltas[: i + 1]), deltas[i][1])
            for i in range(len(deltas))
        )
        for user, deltas in enumerate(user_deltas)
    }


def as_events(users: dict[str, list[tuple[int, str]]]) -> list[tuple]:
    return [
        event(second, product, "xy"[second % 2], user)
        for user, timeline in users.items()
        for second, product in timeline
    ]


def reference_sessions(
    seconds: list[int], gap: float, cap: float = float("inf")
) -> list[tuple[int, int, int]]:
    sessions = []
    for second in seconds:
        if (
            not sessions
            or second - sessions[-1][-1] > gap
            or second - sessions[-1][0] > cap
        ):
            sessions.append([])
        sessions[-1].append(second)
    return [(session[0], session[-1], len(session)) for session in sessions]


@few_large_examples
@given(timelines, limits, limits)
def test_gap_and_capped_sessions_match_reference(spark, user_deltas, gap, cap):
    users = build_user_timelines(user_deltas)
    events_df = events(spark, *as_events(users))
    columns = ["user_id", START, END, "event_count"]

    def build_expected(*thresholds: int) -> list[tuple]:
        return [
            (user, *session)
            for user, timeline in users.items()
            for session in reference_sessions([ts for ts, _ in timeline], *thresholds)
        ]

    assert values(
        footfall.gap_session_table(events_df, ["user_id"], gap), *columns
    ) == build_expected(gap)
    assert values(
        capped_sessions(events_df, ["user_id"], gap, cap), *columns
    ) == build_expected(gap, cap)


@few_large_examples
@given(timelines, limits)
def test_runs_with_timeout_preserve_bounds_when_split_by_detail(
    spark, user_deltas, timeout
):
    users = build_user_timelines(user_deltas)
    runs_df = run_table(
        count_steps(events(spark, *as_events(users)), "category"),
        detail=["category"],
        timeout=timeout,
    )
    expected = [
        (user, product, *session)
        for user, timeline in users.items()
        for product, run in groupby(timeline, key=lambda step: step[1])
        for session in reference_sessions([second for second, _ in run], timeout)
    ]
    assert values(
        runs_df.groupBy("user_id", "product", START, END).sum("event_count")
    ) == sorted(expected)


@few_large_examples
@given(timelines, limits)
def test_product_transitions_match_reference(spark, user_deltas, gap):
    users = build_user_timelines(user_deltas)
    expected = [
        (user, target_time, source, target)
        for user, timeline in users.items()
        for (source_time, source), (target_time, target) in zip(timeline, timeline[1:])
        if source != target and target_time - source_time <= gap
    ]
    assert values(product_moves(events(spark, *as_events(users)), gap)) == sorted(
        expected
    )


@few_large_examples
@given(timelines, limits)
def test_merging_split_events_matches_full_sessionization(spark, user_deltas, gap):
    rows = as_events(build_user_timelines(user_deltas))
    full_df, first_df, second_df = (
        events(spark, *subset) for subset in (rows, rows[::2], rows[1::2])
    )
    expected_df, stored_df, new_df = (
        footfall.collect_sessions(df, gap=gap) for df in (full_df, first_df, second_df)
    )
    columns = ["user_id", "category", START, END, "events"]
    expected = values(expected_df, *columns)
    assert (
        values(footfall.merge_sessions(stored_df, new_df, gap=gap), *columns)
        == expected
    )
    assert (
        values(footfall.extend_sessions(stored_df, second_df, gap=gap), *columns)
        == expected
    )
