"""Page view tests: correctness across time slices and shuffle cost."""

from pyspark.sql.functions import array_repeat, explode, lit

from footfall.operators.page_views import page_views
from footfall.plans.inputs import user_events
from footfall.schema import END, START
from tests.builders import event, events, values
from tests.measures import measure_shuffle
from tests.test_scaling import ROWS, skewed_events


def test_all_events_are_shuffled_once(spark, tiny_shop):
    events_df = user_events(spark, tiny_shop).drop("received_at")
    assert (
        sorted(measure_shuffle(page_views, events_df).written)[-2]
        < 0.4 * events_df.count()
    )


def test_duplicate_events_do_not_skew_shuffle(spark):
    assert (
        0
        < measure_shuffle(page_views, skewed_events(spark, "copies")).most_rows
        < ROWS / 6
    )


def test_view_spans_time_slices_and_duplicate_opens_start_one_view(spark):
    zooms = [
        event(second, action="zoom")
        for second in (0, 800, 1100, 1400, 1700, 1900, 2500)
    ]
    opens_df = (
        events(spark, 590)
        .withColumn("copy", explode(array_repeat(lit(0), 20_001)))
        .drop("copy")
    )
    views_df = page_views(events(spark, *zooms, 1950, 1950).union(opens_df))
    assert values(
        views_df.groupBy("session_id", START, END, "page_was_opened").count()
    ) == [
        ("u_1", 0, 0, False, 1),
        ("u_2", 590, 1900, True, 20_006),
        ("u_3", 1950, 1950, True, 2),
        ("u_4", 2500, 2500, False, 1),
    ]
