"""Direct transitions between product pages."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, lead, lit, when

from footfall.functions.clock import seconds_between
from footfall.operators.scans import with_range_window_columns
from footfall.schema import DEFAULT_GAP


def add_product_transitions(steps: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Add ``to_product`` and ``move_time`` where a user's next step is on another product and within the gap.

    ``ends_stay`` is true for these transitions and for steps with no successor within the gap. ``steps`` has one row
    per user, second and product, and is ordered by time, then product.
    """

    def build_transition_columns(user_window: WindowSpec) -> dict[str, Column]:
        ordered_window = user_window.orderBy("event_time", "product")
        next_product = lead("product").over(ordered_window)
        next_time = lead("event_time").over(ordered_window)
        is_transition = when(
            seconds_between("event_time", next_time) <= gap,
            next_product != col("product"),
        )
        return {
            "to_product": when(is_transition, next_product),
            "move_time": when(is_transition, next_time),
            "ends_stay": coalesce(is_transition, lit(True)),
        }

    return with_range_window_columns(
        steps, build_transition_columns, ["user_id"], "event_time", after=gap
    )


def product_moves(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Return one row per transition: ``user_id``, ``move_time``, ``from_product`` and ``to_product``."""
    steps = events.select("user_id", "event_time", "product").distinct()
    transitions = add_product_transitions(steps, gap).filter(
        col("to_product").isNotNull()
    )
    return transitions.select(
        "user_id", "move_time", col("product").alias("from_product"), "to_product"
    )
