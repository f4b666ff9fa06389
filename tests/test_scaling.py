"""Test the physical plan properties that determine whether a query scales to large, skewed tables."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, pmod, upper, when, xxhash64

import footfall
from footfall.functions.clock import DAY, HOUR, from_epoch_seconds
from footfall.operators.boundaries import session_boundaries
from footfall.operators.capped import capped_sessions
from footfall.operators.identity import stitch_user_ids
from footfall.operators.joins import broadcast_if_small, union_by_name
from footfall.operators.moves import product_moves
from footfall.operators.runs import product_time
from footfall.plans.inputs import category_events, shop_sessions, user_events
from footfall.reports.audience import flag_bursty_users
from footfall.reports.journeys import entry_exit_products, session_funnel
from footfall.reports.paths import top_session_paths
from footfall.reports.products import product_rank, weekly_top_product_moves
from footfall.reports.quality import event_quality_by_day
from footfall.reports.session_rules import gap_sensitivity, site_visits
from footfall.reports.time_spent import elapsed_time_report, time_spent_by_level
from footfall.sources.scratch import checkpoint_rows, get_checkpoint_folder
from tests.measures import (
    SIMULATED_CLUSTER_CONF,
    capture_physical_plans,
    measure_shuffle,
)
from tests.settings import temporary_settings

ROWS = 120_000
ROW_BYTES = 100

SKEW_RESISTANT_OPERATORS = {
    "gap_sessions": footfall.gap_sessions,
    "global_session_ids": footfall.global_session_ids,
    "product_sessions": footfall.product_sessions,
    "product_session_table": footfall.product_session_table,
    "session_boundaries": session_boundaries,
    "capped_sessions": capped_sessions,
    "product_moves": product_moves,
    "site_visits": site_visits,
    "collect_session_pages": footfall.collect_session_pages,
    "entry_exit_products": entry_exit_products,
    "top_session_paths": top_session_paths,
    "flag_bursty_users": flag_bursty_users,
    "attach_bounds": lambda events: footfall.attach_bounds(
        events.withColumn("session_id", upper("user_id"))
    ),
    "event_quality_by_day": lambda events: event_quality_by_day(
        events.withColumn("received_at", events.event_time)
    ),
    "match_sessions": lambda events: footfall.match_sessions(
        events,
        footfall.gap_session_table(events).withColumn("session_id", upper("user_id")),
    ),
}


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def skewed_events(spark, shape: str) -> DataFrame:
    """Generate events where one user has a third of the rows: over ten days, one day, two hours, or all duplicates."""
    is_hot = col("id") % 3 == 0
    hash_key = when(is_hot & lit(shape == "copies"), 0).otherwise(col("id"))
    span = when(
        is_hot, {"burst": 2 * HOUR, "dense": DAY}.get(shape, 10 * DAY)
    ).otherwise(10 * DAY)

    def hash_bucket(salt: int, num_buckets: Column | int) -> Column:
        return pmod(xxhash64(hash_key, lit(salt)), lit(num_buckets))

    return spark.range(0, ROWS, 1, 16).select(
        lit("c").alias("category"),
        hash_bucket(1, 50).cast("string").alias("product"),
        when(is_hot, "hot")
        .otherwise(hash_bucket(2, 5000).cast("string"))
        .alias("user_id"),
        from_epoch_seconds(hash_bucket(3, span)).alias("event_time"),
        lit("open_page").alias("event_type"),
    )


@pytest.mark.parametrize("shape", ["endless", "burst", "copies"])
@pytest.mark.parametrize("name", SKEW_RESISTANT_OPERATORS)
def test_hot_key_does_not_skew_shuffle(spark, name, shape):
    metrics = measure_shuffle(
        SKEW_RESISTANT_OPERATORS[name], skewed_events(spark, shape)
    )
    assert (
        0 < metrics.most_rows < ROWS / 6 and metrics.most_bytes < ROWS / 6 * ROW_BYTES
    )


@pytest.mark.parametrize("name", ["global_session_ids", "capped_sessions"])
def test_hot_key_timestamp_arrays_do_not_skew_shuffle(spark, name):
    hot_df = skewed_events(spark, "dense").filter("user_id = 'hot'")
    assert (
        measure_shuffle(SKEW_RESISTANT_OPERATORS[name], hot_df).most_bytes
        < ROWS / 3 * 6
    )


@pytest.mark.parametrize(
    "operator", [stitch_user_ids, product_rank], ids=lambda operator: operator.__name__
)
def test_graph_with_high_degree_vertex_does_not_skew_shuffle(spark, operator):
    row_id = col("id")
    endpoints = [
        when(row_id % 3 == 0, -1).otherwise(row_id - row_id % 3 + 1).cast("string"),
        row_id.cast("string"),
    ]
    edges_df = spark.range(0, ROWS // 4, 1, 8).select(*endpoints, *endpoints)
    graph_df = edges_df.toDF("user_id", "linked_user_id", "from_product", "to_product")
    fast_converging_operator = (
        partial(operator, damping=0.01) if operator is product_rank else operator
    )
    assert (
        0 < measure_shuffle(fast_converging_operator, graph_df).most_rows < ROWS / 4 / 4
    )


@pytest.mark.parametrize(
    "operator", [footfall.product_sessions, session_boundaries, product_time]
)
def test_all_events_are_shuffled_at_most_twice(spark, small_shop, operator):
    events = user_events(spark, small_shop).drop("received_at")
    assert sorted(measure_shuffle(operator, events).written)[-3] < 0.55 * events.count()


def test_pagination_numbers_rows_only_for_oversized_sessions(spark, tiny_shop):
    events = category_events(spark, tiny_shop).drop("received_at")
    assert (
        sum(measure_shuffle(footfall.collect_session_pages, events).written)
        < 3 * events.count()
    )


def test_preaggregating_inner_runs_shuffles_fewer_rows_than_building_all_runs(
    spark, small_shop
):
    events = user_events(spark, small_shop)
    preaggregated = measure_shuffle(product_time, events)
    baseline = measure_shuffle(
        lambda df: footfall.time_spent(footfall.product_session_table(df), ["product"]),
        events,
    )
    assert sum(preaggregated.written) < sum(baseline.written)


@pytest.mark.parametrize(
    ("report", "scans", "shuffles"),
    [
        (time_spent_by_level, 1, 7),
        (
            lambda events: union_by_name(*footfall.session_report(events).values()),
            3,
            14,
        ),
    ],
    ids=["time spent", "session report"],
)
def test_reports_compute_each_session_type_once(
    spark, tiny_shop, report, scans, shuffles
):
    with temporary_settings(spark, SIMULATED_CLUSTER_CONF):
        plans = capture_physical_plans(
            spark, lambda: report(category_events(spark, tiny_shop)).collect()
        )
    final_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    assert (final_plans.count("Scan parquet"), final_plans.count("- Exchange")) == (
        scans,
        shuffles,
    )


@pytest.mark.parametrize(
    "report",
    [entry_exit_products, weekly_top_product_moves],
    ids=lambda report: report.__name__,
)
def test_high_product_cardinality_does_not_skew_shuffle(spark, report):
    events = skewed_events(spark, "endless").withColumn(
        "product", concat_ws("-", "product", "event_time")
    )
    assert 0 < measure_shuffle(report, events).most_rows < ROWS / 6


def test_median_scans_once_with_column_pruning_and_filter_pushdown(spark, tiny_shop):
    plan = final_plan(footfall.median_session_duration(shop_sessions(spark, tiny_shop)))
    (scan,) = re.findall(r"FileScan.*", plan)
    assert (
        "ReadSchema: struct<category:string,user_id:string,event_time:timestamp_ntz>"
        in scan
    )
    assert all(
        f"IsNotNull({name})" in scan for name in ("category", "user_id", "event_time")
    )


@pytest.mark.parametrize(
    ("source", "operator", "scans", "shuffles"),
    [
        (category_events, footfall.gap_session_table, 1, 2),
        (category_events, footfall.gap_sessions, 2, 4),
        (category_events, session_funnel, 1, 3),
        (category_events, gap_sensitivity, 1, 4),
        (shop_sessions, footfall.user_time_buckets, 1, 3),
        (shop_sessions, elapsed_time_report, 1, 5),
        (user_events, footfall.product_sessions, 1, 4),
        (user_events, footfall.product_session_table, 1, 3),
        (user_events, session_boundaries, 1, 3),
    ],
)
def test_core_plans_run_in_jvm_with_expected_scans_and_shuffles(
    spark, tiny_shop, source, operator, scans, shuffles
):
    with temporary_settings(spark, SIMULATED_CLUSTER_CONF):
        plan = final_plan(operator(source(spark, tiny_shop)))
    assert (plan.count("FileScan"), plan.count("- Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|Arrow", plan)


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    with temporary_settings(spark, SIMULATED_CLUSTER_CONF):
        small_plan, large_plan = (
            final_plan(
                spark.range(10).join(
                    broadcast_if_small(spark.range(size), max_bytes=1000), "id"
                )
            )
            for size in (10, 1000)
        )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_checkpoint_uses_shared_directory_and_truncates_lineage(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("a\nb\n")
    checkpointed_df = checkpoint_rows(spark.read.text(str(source)))
    source.write_text("")
    assert checkpointed_df.count() == 2
    assert get_checkpoint_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
