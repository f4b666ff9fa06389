"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, lit, when

from footfall.functions.clock import from_epoch_seconds
from footfall.plans import estimates, time_spent, traffic
from footfall.plans.sql_parts import SESSION, SESSIONS, WEEK, usable_rows_sql
from footfall.reports import sketches
from footfall.reports.audience import sample_users
from footfall.schema import END, START
from tests.comparison import run_sql


@pytest.fixture(params=["small_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def values_near_rank(
    sorted_values: list[int], quantile: float, rank_error: float
) -> list[int]:
    min_rank = math.floor((quantile - rank_error) * len(sorted_values))
    max_rank = math.ceil((quantile + rank_error) * len(sorted_values))
    return sorted_values[max(min_rank - 1, 0) : max_rank]


def test_approx_median_is_within_rank_error(spark, shop):
    totals = dict(
        query_exact_rows(
            shop,
            f"SELECT category, list(total ORDER BY total) FROM {SESSIONS} GROUP BY ALL",
        )
    )
    medians = dict(time_spent.approx_median_session_duration(spark, shop).collect())
    assert medians.keys() == totals.keys()
    assert all(
        median in values_near_rank(totals[category], 0.5, 0.0001)
        for category, median in medians.items()
    )


def test_approx_duration_quantiles_are_within_rank_error(spark, shop):
    durations_sql = f"""SELECT category, week, list(seconds ORDER BY seconds) FROM (SELECT *, {WEEK} AS week FROM {SESSIONS})
                 GROUP BY category, ROLLUP (week)"""
    durations_by_group = {
        (category, week): durations
        for category, week, durations in query_exact_rows(shop, durations_sql)
    }
    rows = estimates.approx_duration_quantiles(spark, shop).collect()
    assert {row[:3] for row in rows} == {
        (*group, percentile)
        for group in durations_by_group
        for percentile in (25, 50, 75, 95)
    }
    for row in rows:
        durations = durations_by_group[row.category, row.week_start]
        assert row.sessions == len(durations) and row.seconds in values_near_rank(
            durations, row.percentile / 100, 0.01
        )


def test_approx_distinct_users_are_within_tolerance_for_every_period(spark, shop):
    periods_sql = f"""SELECT category, unnest(['day', 'week', 'all']) AS period, user_id,
                         unnest([event_time::DATE, date_trunc('week', event_time)::DATE, NULL]) AS day
                  FROM {usable_rows_sql()}"""
    exact_counts = query_exact_rows(
        shop,
        f"SELECT category, period, day, count(DISTINCT user_id) FROM ({periods_sql}) GROUP BY ALL",
    )
    approx_counts = {
        row[:3]: row.users
        for row in estimates.approx_distinct_users(spark, shop).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.03
    )


def test_approx_dominant_users_include_heavy_hitters_and_exclude_infrequent_users(
    spark, shop
):
    counts_sql = f"""SELECT category, user_id, count(*), sum(count(*)) OVER (PARTITION BY category)::BIGINT
                 FROM {usable_rows_sql()} GROUP BY category, user_id"""
    heavy_hitters = {
        row[:2]: row for row in estimates.approx_dominant_users(spark, shop).collect()
    }
    for category, user, user_total, category_total in query_exact_rows(
        shop, counts_sql
    ):
        if row := heavy_hitters.pop((category, user), None):
            assert (
                user_total >= 0.005 * category_total
                and row.category_events == category_total
                and abs(row.events - user_total) <= 0.001 * category_total
            )
        else:
            assert user_total < 0.01 * category_total
    assert not heavy_hitters


def test_approx_audience_overlap_is_within_tolerance_for_every_category_pair(
    spark, shop
):
    audiences = defaultdict(set)
    for category, user in query_exact_rows(
        shop, f"SELECT DISTINCT category, user_id FROM {usable_rows_sql()}"
    ):
        audiences[category].add(user)
    rows = estimates.approx_audience_overlap(spark, shop).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for category_a, category_b, union_estimate, intersection_estimate in rows:
        union = audiences[category_a] | audiences[category_b]
        intersection = audiences[category_a] & audiences[category_b]
        assert (union_estimate, intersection_estimate) == pytest.approx(
            (len(union), len(intersection)), abs=0.04 * len(union)
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    num_rows, row_id = 600_000, col("id")
    start_seconds = row_id % 7 * 86_400
    df = spark.range(num_rows).select(
        lit("c").alias("category"),
        when(row_id % 3 == 0, "hot").otherwise(row_id.cast("string")).alias("user_id"),
        *(
            from_epoch_seconds(start_seconds).alias(name)
            for name in ("event_time", START)
        ),
        from_epoch_seconds(start_seconds + row_id).alias(END),
    )
    user_sketches_df = sketches.daily_user_sketches(df)
    duration_sketches_df = sketches.daily_duration_sketches(df)
    assert all(
        len(row.sketch) < 25_000
        for sketches_df in (user_sketches_df, duration_sketches_df)
        for row in sketches_df.collect()
    )
    assert sketches.distinct_users(user_sketches_df).filter(
        "period = 'all'"
    ).first().users == pytest.approx(400_001, rel=0.03)
    for row in (
        sketches.duration_quantiles(duration_sketches_df)
        .filter("week_start IS NULL")
        .collect()
    ):
        assert row.seconds / num_rows == pytest.approx(row.percentile / 100, abs=0.01)
    (heavy_hitter,) = sketches.dominant_users(df).collect()
    assert (heavy_hitter.user_id, heavy_hitter.events) == (
        "hot",
        pytest.approx(num_rows / 3, abs=0.001 * num_rows),
    )


def test_distinct_count_is_unaffected_by_row_order_and_duplicates(spark):
    events_df = spark.range(0, 50_000, 1, 1).select(
        lit("c").alias("category"),
        col("id").cast("string").alias("user_id"),
        from_epoch_seconds(lit(0)).alias("event_time"),
    )
    variants = [
        events_df,
        events_df.sortWithinPartitions(desc("user_id")),
        events_df.union(events_df).repartition(5),
    ]
    counts = [
        sketches.distinct_users(sketches.daily_user_sketches(df)).collect()
        for df in variants
    ]
    assert len({row.users for rows in counts for row in rows}) == 1


def test_sampled_users_keep_all_their_sessions(spark, shop):
    sessions = query_exact_rows(shop, f"SELECT {SESSION} FROM {SESSIONS}")
    sample = traffic.sample_user_sessions(spark, shop).collect()
    all_users = {row[0] for row in sessions}
    sampled_users = {row.user_id for row in sample}
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )
    assert sorted(map(tuple, sample)) == sorted(
        row for row in sessions if row[0] in sampled_users
    )


def test_sampling_depends_only_on_user_id(spark):
    def get_sampled_ids(num_users: int, num_partitions: int) -> set[int]:
        users_df = spark.range(0, num_users, 1, num_partitions).withColumn(
            "user_id", col("id").cast("string")
        )
        return {row.id for row in sample_users(users_df).collect()}

    assert get_sampled_ids(1000, 1) == {
        user_id for user_id in get_sampled_ids(5000, 7) if user_id < 1000
    }
