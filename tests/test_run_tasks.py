"""Test that the partition count scales with the step count, so per-task memory does not grow with the input."""

import re
from collections.abc import Callable

import pytest

from footfall.operators.runs import product_session_table, product_time
from footfall.schema import END, START
from footfall.streaming.product_sessions import ProductSessionStream, TopProductStream
from tests.builders import events, values
from tests.measures import capture_physical_plans


@pytest.fixture
def steps(spark, monkeypatch) -> int:
    """Set two steps per task and return a step count that needs more tasks than there are cores."""
    monkeypatch.setattr("footfall.operators.runs.STEPS_PER_TASK", 2)
    return 2 * (spark.sparkContext.defaultParallelism + 9)


def run_partition_counts(spark, action: Callable[[], object]) -> set[tuple[str, int]]:
    plans = "".join(capture_physical_plans(spark, action))
    return {
        (key, int(count))
        for key, count in re.findall(
            r"hashpartitioning\(user_id#\d+, (_\w+)#\w+, (\d+)", plans
        )
    }


def test_product_session_stream_scales_partitions_with_batch_size(
    spark, tmp_path, steps
):
    job = ProductSessionStream(spark, str(tmp_path))
    partition_counts = run_partition_counts(
        spark, lambda: job.apply_batch(events(spark, *range(steps)), 0)
    )
    assert partition_counts == {("_slice", steps // 2), ("_lane", steps // 2)}
    assert values(job.result(), START, END, "event_count") == [(0, steps - 1, steps)]


def test_top_product_stream_scales_partitions_with_reprocessed_steps(
    spark, tmp_path, steps
):
    job = TopProductStream(spark, str(tmp_path))
    job.apply_batch(events(spark, *range(1, steps)), 0)
    partition_counts = run_partition_counts(
        spark, lambda: job.apply_batch(events(spark, 0), 1)
    )
    assert partition_counts == {("_slice", steps // 2 + 1), ("_lane", steps // 2 + 1)}
    assert values(job.result()) == [("p", "c", steps * steps)]


@pytest.mark.parametrize("operator", [product_time, product_session_table])
def test_run_operators_scale_partitions_with_event_count(spark, steps, operator):
    partition_counts = run_partition_counts(
        spark, lambda: operator(events(spark, *range(steps))).collect()
    )
    assert partition_counts == {("_slice", steps // 2), ("_lane", steps // 2)}
