"""Attribute sales to categories based on the sessions preceding each checkout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.clock import DAY, add_seconds, seconds_between
from footfall.functions.frames import preceding_rows_frame
from footfall.functions.sessions import session_duration
from footfall.operators.gaps import gap_session_table
from footfall.operators.joins import join_lookup
from footfall.operators.scans import forward_asof_join_min
from footfall.reports.journeys import product_actions
from footfall.schema import CHECKOUT, DEFAULT_GAP, END, SESSION_KEYS, START
from footfall.sources.scratch import checkpoint_rows

_SALE = ["user_id", "sale_time"]


def attribute_checkouts(
    events: DataFrame,
    catalog: DataFrame,
    look_back: int = 7 * DAY,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Return attributed ``sales`` per category, with first-touch, last-touch and time-weighted revenue.

    A sale is a distinct checkout of a product with a list price. Its touchpoints are the user's sessions that overlap
    the inclusive window ``[sale_time - look_back, sale_time]``, ordered by start time and then category.
    """
    sales = (
        product_actions(events, CHECKOUT, "sale_time")
        .distinct()
        .join(
            catalog.filter(isnotnull("list_price")).select("product", "list_price"),
            "product",
        )
        .groupBy(*_SALE)
        .agg(count("*").alias("sales"), F.sum("list_price").alias("value"))
    )
    sale_window = Window.partitionBy(*_SALE)
    category_by_model = {
        "first_touch_value": F.min(struct("first_start", "category")).over(sale_window)[
            "category"
        ],
        "last_touch_value": F.max(struct("last_start", "category")).over(sale_window)[
            "category"
        ],
    }

    def sum_attributed_value(model: str) -> Column:
        attributed_value = when(col(model) == col("category"), col("value")).otherwise(
            0
        )
        return F.sum(attributed_value).cast("decimal(20,2)").alias(model)

    return (
        _aggregate_touchpoints(
            sales, checkpoint_rows(gap_session_table(events, gap=gap)), look_back
        )
        .withColumns(
            {
                **category_by_model,
                "share": col("seconds") / F.sum("seconds").over(sale_window),
            }
        )
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sales"),
            *map(sum_attributed_value, category_by_model),
            F.sum(col("share") * col("value")).alias("time_weighted_value"),
        )
    )


def _aggregate_touchpoints(
    sales: DataFrame, sessions: DataFrame, look_back: int
) -> DataFrame:
    """Return in-window session ``seconds`` and the first and last touchpoint start times per sale and category.

    Joining sales directly to sessions would explode for highly active users. Instead, each lookback window boundary is
    as-of joined to the category's next session to get cumulative session time; the difference is the in-window time.
    """
    key_window = Window.partitionBy(*SESSION_KEYS).orderBy(START)
    prior_seconds = zeroifnull(
        F.sum(session_duration()).over(preceding_rows_frame(key_window))
    ).alias("before")
    session_info = struct(
        START, prior_seconds, lag(START).over(key_window).alias("previous_start")
    )
    session_ends = sessions.select(
        *SESSION_KEYS, col(END).alias("moment"), session_info.alias("next")
    )
    totals = sessions.groupBy(*SESSION_KEYS).agg(
        F.sum(session_duration()).alias("total"), F.max(START).alias("last")
    )
    bounds = posexplode(
        array(add_seconds("sale_time", -look_back), add_seconds("sale_time", 1))
    )
    sale_bounds = checkpoint_rows(
        join_lookup(sales, totals, ["user_id"], "inner").select(
            "*", bounds.alias("end", "moment")
        )
    )

    is_upper_bound = col("end") == 1
    next_start = col(f"next.{START}")
    elapsed_seconds = greatest(seconds_between(next_start, "moment"), lit(0))
    cumulative_seconds = coalesce(col("next.before") + elapsed_seconds, "total")
    latest_start = coalesce(
        when(elapsed_seconds > 0, next_start), "next.previous_start", "last"
    )
    return (
        forward_asof_join_min(sale_bounds, session_ends, SESSION_KEYS, "moment", "next")
        .groupBy(*sales.columns, "category")
        .agg(
            F.sum(
                when(is_upper_bound, cumulative_seconds).otherwise(-cumulative_seconds)
            ).alias("seconds"),
            F.min(next_start).alias("first_start"),
            F.max(when(is_upper_bound, latest_start)).alias("last_start"),
        )
        .filter(col("seconds") > 0)
    )
