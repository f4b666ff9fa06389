"""Tests for product sessions when duplicate events are pre-aggregated only in skewed slices."""

from pyspark.sql import DataFrame

import footfall
from footfall.operators.copies import detect_skewed_slices
from footfall.plans import labelling
from footfall.plans.inputs import user_events
from tests.builders import event, events, values
from tests.measures import measure_shuffle
from tests.test_scaling import ROWS, skewed_events


def folding_only_crowds(rows: DataFrame) -> DataFrame:
    return footfall.product_sessions(rows, crowded=detect_skewed_slices(rows))


def test_export_shuffles_full_dataset_only_once(spark, tiny_shop):
    events_df = user_events(spark, tiny_shop)
    metrics = measure_shuffle(
        lambda _: labelling.product_sessions(spark, tiny_shop), events_df
    )
    assert sorted(metrics.written)[-2] < 0.55 * events_df.count()


def test_duplicate_events_do_not_cause_task_skew(spark):
    assert (
        0
        < measure_shuffle(folding_only_crowds, skewed_events(spark, "copies")).most_rows
        < ROWS / 6
    )


def test_labels_do_not_depend_on_which_duplicates_are_preaggregated(spark):
    events_df = events(
        spark,
        *[0, 600, event(1200, None), event(1800, None), 1801, 2400, event(2401, "q")]
        * 3
    )
    expected = values(footfall.product_sessions(events_df))
    for is_skewed in (False, events_df.product.isNull()):
        assert (
            values(footfall.product_sessions(events_df, crowded=is_skewed)) == expected
        )
