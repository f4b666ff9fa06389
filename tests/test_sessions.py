"""Tests for the sessionization rules, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, explode, lit, when

import footfall
from footfall.operators.capped import capped_sessions
from footfall.operators.copies import (
    COPIES_PER_CHUNK,
    collapse_duplicates,
    expand_duplicates,
)
from footfall.operators.page_views import page_views
from footfall.plans.inputs import category_events, user_events
from footfall.plans.labelling import GAP_SESSIONS_SQL, PRODUCT_SESSIONS_SQL
from footfall.schema import END, EVENT_COLUMNS, START
from tests.builders import event, events, values
from tests.comparison import assert_matches_sql


def test_pause_equal_to_gap_does_not_split_session(spark):
    labelled_df = footfall.gap_sessions(events(spark, 601, 0, 300)).withColumn(
        "seconds", footfall.session_duration()
    )
    assert values(labelled_df, "event_time", "session_id", START, END, "seconds") == [
        (0, "u_c_1", 0, 300, 301),
        (300, "u_c_1", 0, 300, 301),
        (601, "u_c_2", 601, 601, 1),
    ]


def test_pauses_are_measured_in_whole_seconds(spark):
    sessions_df = footfall.gap_session_table(
        footfall.usable_events(events(spark, 0.1, 300.9))
    )
    assert values(sessions_df, START, END) == [(0, 300)]


def test_zero_gap_groups_by_second_and_negative_gap_raises(spark):
    assert values(
        footfall.gap_session_table(events(spark, 0, 0, 1), gap=0), START, "event_count"
    ) == [(0, 2), (1, 1)]
    with pytest.raises(ValueError, match="negative"):
        footfall.gap_sessions(events(spark, 0), gap=-1)


def test_interleaved_categories_split_global_sessions_but_not_keyed_sessions(spark):
    interleaved_df = events(
        spark, event(0, category="A"), event(10, category="B"), event(20, category="A")
    )
    keyed_df = footfall.gap_sessions(interleaved_df)
    global_df = footfall.global_session_ids(interleaved_df)
    assert values(keyed_df, "event_time", "session_id", END) == [
        (0, "u_A_1", 20),
        (10, "u_B_1", 10),
        (20, "u_A_1", 20),
    ]
    assert values(global_df, "event_time", "session_id", END) == [
        (0, 1, 0),
        (10, 2, 10),
        (20, 2, 20),
    ]


def test_sessions_with_colliding_ids_are_not_merged(spark):
    events_df = events(
        spark, event(0, user="u", category="a_b"), event(5, user="u_a", category="b")
    )
    assert values(footfall.gap_sessions(events_df), "session_id", START, END) == [
        ("u_a_b_1", 0, 0),
        ("u_a_b_1", 5, 5),
    ]
    assert (
        footfall.aggregate_sessions(events_df).select("session_id").distinct().count()
        == 2
    )


def test_product_sessions_have_no_timeout_and_revisit_starts_new_session(spark):
    events_df = events(spark, 0, 50_000, 90_000, event(90_010, "other"), 90_020)
    assert values(footfall.product_sessions(events_df), "session_id", START, END) == [
        *[("u_1", 0, 90_000)] * 3,
        ("u_2", 90_010, 90_010),
        ("u_3", 90_020, 90_020),
    ]


def test_events_in_same_second_are_ordered_by_product(spark):
    labelled_df = footfall.product_sessions(
        events(spark, event(0, "p2"), event(0, "p1"), event(5, "p2"))
    )
    assert values(labelled_df, "session_id", "product", START, END) == [
        ("u_1", "p1", 0, 0),
        *[("u_2", "p2", 0, 5)] * 2,
    ]


def test_every_null_product_event_counts_as_session_start(spark):
    labelled_df = footfall.product_sessions(
        events(spark, event(0, None), event(0, None), event(1, None))
    )
    assert values(labelled_df, "event_time", "session_id") == [
        (0, "u_2"),
        (0, "u_2"),
        (1, "u_3"),
    ]


def test_only_first_duplicate_event_starts_gap_session(spark):
    flagged_df = footfall.gap_boundaries(events(spark, 0, 7200, 7200))
    assert values(flagged_df, "event_time", "pause_seconds", "starts_gap_session") == [
        (0, None, 1),
        (7200, 0, 0),
        (7200, 7200, 1),
    ]


def test_gap_boundaries_ids_and_bounds_compose_to_gap_sessions(spark, awkward_shop):
    flagged_df = footfall.gap_boundaries(category_events(spark, awkward_shop))
    keyed_df = footfall.keyed_session_ids(flagged_df, "starts_gap_session").select(
        *EVENT_COLUMNS, "session_id"
    )
    assert_matches_sql(footfall.attach_bounds(keyed_df), awkward_shop, GAP_SESSIONS_SQL)


def test_change_boundaries_ids_and_bounds_compose_to_product_sessions(
    spark, awkward_shop
):
    keys = ["user_id"]
    flagged_df = footfall.change_boundaries(user_events(spark, awkward_shop))
    keyed_df = footfall.keyed_session_ids(
        flagged_df, "starts_product_session", keys
    ).select(*EVENT_COLUMNS, "session_id")
    labelled_df = footfall.attach_bounds(
        keyed_df, keys, footfall.session_bounds(keyed_df, keys)
    )
    assert_matches_sql(labelled_df, awkward_shop, PRODUCT_SESSIONS_SQL)


def test_duration_cap_resets_at_each_session_start(spark):
    sessions_df = capped_sessions(
        events(spark, 0, 300, 600, 900, 1000, 1300, 1600, 1900, 1901, 2202)
    )
    assert values(sessions_df, START, END, "event_count", "opened_by") == [
        (0, 900, 4, "first"),
        (1000, 1900, 4, "cap"),
        (1901, 1901, 1, "cap"),
        (2202, 2202, 1, "gap"),
    ]


def test_page_view_ends_on_reload_product_change_or_timeout(spark):
    actions = [
        (0, "p", "zoom"),
        (0, "p", "open_page"),
        (300, "p", "zoom"),
        (601, "p", "zoom"),
        (602, "q", "zoom"),
    ]
    actions += [(603, "q", "open_page"), (604, "q", "open_page"), (605, "q", None)]
    views_df = page_views(
        events(
            spark,
            *(
                event(second, product, action=action)
                for second, product, action in actions
            ),
        )
    )
    assert values(views_df, "session_id", START, END, "page_was_opened") == [
        *[("u_1", 0, 300, True)] * 3,
        ("u_2", 601, 601, False),
        ("u_3", 602, 602, False),
        ("u_4", 603, 603, True),
        *[("u_5", 604, 605, True)] * 2,
    ]


def test_heavily_duplicated_events_mid_slice_inherit_labels_of_first_occurrence(spark):
    num_copies = COPIES_PER_CHUNK * 2 + 1
    copy_col = explode(
        array_repeat(
            lit(0), when(F.second("event_time").isin(20, 40), num_copies).otherwise(1)
        )
    )
    events_df = events(
        spark, event(-9000, "a"), event(10, "b"), event(20, "c"), 30, 40, 50, 9000
    )
    events_df = events_df.withColumn("copy", copy_col).drop("copy")
    assert values(
        footfall.product_sessions(events_df).groupBy("session_id", START, END).count()
    )[2:] == [
        ("u_3", 20, 20, num_copies),
        ("u_4", 30, 9000, num_copies + 3),
    ]
    flag_counts_df = (
        footfall.change_boundaries(events_df).groupBy("starts_product_session").count()
    )
    assert values(flag_counts_df) == [(0, 2 * num_copies + 1), (1, 4)]


def test_duplicates_round_trip_through_collapse_and_chunked_expand(spark):
    expanded_df = expand_duplicates(
        collapse_duplicates(events(spark, *[0] * 25, 1)), chunk_size=10
    )
    assert values(expanded_df, "event_time", "copy_number") == [
        *((0, number) for number in range(1, 26)),
        (1, 1),
    ]


def test_extra_columns_are_preserved(spark):
    events_df = events(spark, 0, 0).withColumn("device", lit("phone"))
    for sessionize in (
        footfall.gap_sessions,
        footfall.product_sessions,
        footfall.global_session_ids,
    ):
        assert values(sessionize(events_df), "device") == [("phone",), ("phone",)]
