"""Tests for building, merging, extending, matching and exploding session tables."""

from pyspark.sql.functions import col, concat, lit, sequence, transform

import footfall
from footfall.functions.clock import add_seconds
from footfall.plans.inputs import category_events
from footfall.reports.quality import audit_sessions
from footfall.schema import END, EVENT_COLUMNS, START
from footfall.sources.tables import read_table
from tests.builders import event, events, stored_sessions, values


def test_merge_uses_latest_end_time_for_nested_sessions(spark):
    merged_df = footfall.merge_sessions(
        stored_sessions(spark, (0, 1000), (400, 500), (1250, 1300), (1601, 1601))
    )
    assert values(merged_df, "session_id", START, END, "buffer_count") == [
        ("s1", 0, 1300, 3),
        ("s4", 1601, 1601, 1),
    ]


def test_new_event_merges_two_sessions_or_starts_a_new_one(spark):
    extended_df = footfall.extend_sessions(
        stored_sessions(spark, (0, 0), (600, 700)), events(spark, 300, 1001)
    )
    assert values(
        extended_df, START, END, "stored_session_id", "buffer_count", "added_events"
    ) == [
        (0, 700, "s1", 2, 1),
        (1001, 1001, None, 0, 1),
    ]


def test_event_near_two_sessions_matches_earlier_without_join_fanout(spark):
    sessions_df = stored_sessions(spark, (0, 0), (600, 600))
    matched_df = footfall.match_sessions(
        events(spark, -301, -300, 300, 300, 301, 901), sessions_df.union(sessions_df)
    )
    expected = [
        (-301, None),
        (-300, "s1"),
        (300, "s1"),
        (300, "s1"),
        (301, "s2"),
        (901, None),
    ]
    assert values(matched_df, "event_time", "session_id") == expected


def test_merge_sessions_is_idempotent(spark, awkward_shop):
    merged_df = footfall.merge_sessions(
        footfall.usable_sessions(read_table(spark, awkward_shop, "session_buffers"))
    )
    remerged_df = footfall.merge_sessions(merged_df)
    assert values(remerged_df.drop("buffer_count")) == values(
        merged_df.drop("buffer_count")
    )


def test_collect_then_explode_matches_aggregate_sessions(spark, awkward_shop):
    events_df = category_events(spark, awkward_shop).select(*EVENT_COLUMNS)
    expected = values(footfall.aggregate_sessions(events_df))
    for df in (
        footfall.collect_sessions(events_df),
        footfall.collect_session_pages(events_df, page_seconds=600),
    ):
        assert values(footfall.explode_sessions(df)) == expected


def test_pagination_splits_events_and_preserves_session_bounds(spark):
    pages_df = footfall.collect_session_pages(
        events(spark, 0, 299, 300, 600), page_seconds=300
    )
    assert values(pages_df, "page", START, END, "event_count") == [
        (0, 0, 600, 2),
        (1, 0, 600, 1),
        (2, 0, 600, 1),
    ]


def test_audit_detects_single_gap_violation_in_large_session(spark):
    seconds = concat(sequence(lit(0), lit(200_000)), lit([200_301]))
    first_event = col("events")[0]
    event_array = transform(
        seconds,
        lambda second: first_event.withField("event_time", add_seconds(START, second)),
    )
    audit_df = audit_sessions(
        stored_sessions(spark, (0, 200_301)).withColumn("events", event_array)
    )
    assert values(audit_df) == [("s1", False, False, True, False, False)]


def test_bursts_and_duplicates_split_into_parts_and_round_trip(spark):
    events_df = events(
        spark,
        *(event(index % 800, f"p{index}") for index in range(1050)),
        *[1000] * 230,
    )
    pages_df = footfall.collect_session_pages(events_df, part_events=100)
    full_parts = [(0, part, 100) for part in range(10)]
    assert values(pages_df, "page", "part", "event_count") == [
        *full_parts,
        (0, 10, 50),
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 30),
    ]
    assert values(footfall.explode_sessions(pages_df)) == values(
        footfall.aggregate_sessions(events_df)
    )
