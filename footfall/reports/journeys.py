"""User journey reports: conversion funnels, entry and exit products, and cart abandonment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from footfall.functions.clock import DAY, add_seconds
from footfall.operators.gaps import aggregate_session_details
from footfall.operators.joins import union_by_name
from footfall.operators.scans import forward_asof_join_min
from footfall.operators.spans import event_spans, aggregate_spans_by_cell
from footfall.schema import (
    CART_ADD,
    CHECKOUT,
    DEFAULT_GAP,
    END,
    OPEN_PAGE,
    SESSION_KEYS,
    START,
)
from footfall.sources.scratch import checkpoint_rows


def session_funnel(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Count sessions per category that reach each funnel step in order: page open, add to cart, checkout."""

    def get_event_time(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_time"))

    steps = event_spans(events).withColumns(
        {
            "opened": get_event_time(OPEN_PAGE),
            "carts": get_event_time(CART_ADD),
            "checkout": get_event_time(CHECKOUT),
        }
    )
    # The collected set is bounded: at most one cart timestamp per second of the cell (time bucket).
    cells = aggregate_spans_by_cell(
        steps,
        SESSION_KEYS,
        gap,
        {"opened": F.min, "carts": collect_set, "checkout": F.max},
    )
    session_cols = [*SESSION_KEYS, "session_number"]
    first_cart_time = array_min(
        F.filter("carts", lambda cart_time: cart_time >= col("opened"))
    )
    sessions = (
        cells.withColumn(
            "opened", F.min("opened").over(Window.partitionBy(*session_cols))
        )
        .groupBy(*session_cols, "opened")
        .agg(
            F.min(first_cart_time).alias("carted"), F.max("checkout").alias("checkout")
        )
    )
    return sessions.groupBy("category").agg(
        count("*").alias("sessions"),
        count("opened").alias("opened"),
        count("carted").alias("carted"),
        count_if(col("checkout") >= col("carted")).alias("checked_out"),
    )


def entry_exit_products(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Count total, entry, exit and single-product sessions per category and product."""
    session_products = checkpoint_rows(
        aggregate_session_details(events, "product", gap=gap).filter(
            isnotnull("product")
        )
    )
    sessions = session_products.groupBy(*SESSION_KEYS, START).agg(
        F.min(struct("first_time", "product"))["product"].alias("entries"),
        F.max(struct("last_time", "product"))["product"].alias("exits"),
        when(count("*") == 1, F.min("product")).alias("only_product_sessions"),
    )
    roles = ["entries", "exits", "only_product_sessions"]
    product_roles = union_by_name(
        session_products.select("category", "product", lit("sessions").alias("role")),
        sessions.unpivot("category", roles, "role", "product").filter(
            isnotnull("product")
        ),
    )
    counts = [
        count_if(col("role") == role).alias(role) for role in ["sessions", *roles]
    ]
    return product_roles.groupBy("category", "product").agg(*counts)


def with_next_checkout(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Add the first ``checkout_time`` at or after ``cart_time`` for the same user and product, or null if none."""
    checkout_lookup = checkouts.withColumn("cart_time", col("checkout_time"))
    return forward_asof_join_min(
        carts, checkout_lookup, ["user_id", "product"], "cart_time", "checkout_time"
    )


def product_actions(events: DataFrame, event_type: str, time_alias: str) -> DataFrame:
    """Select the user, product and timestamp of ``event_type`` events with a non-null product."""
    matching_events = events.filter(
        (col("event_type") == event_type) & col("product").isNotNull()
    )
    return matching_events.select(
        "user_id", "product", col("event_time").alias(time_alias)
    )


def abandoned_carts(
    events: DataFrame, catalog: DataFrame, timeout: int = DAY, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return products added to the cart but not purchased within ``timeout`` seconds of the session end.

    Carts whose timeout has not expired as of the latest event are excluded.
    """
    carts = checkpoint_rows(
        aggregate_session_details(events, "product", "event_type", gap=gap)
        .filter((col("event_type") == CART_ADD) & col("product").isNotNull())
        .select(*SESSION_KEYS, END, "product", col("first_time").alias("cart_time"))
    )
    deadline = add_seconds(END, timeout)
    return (
        with_next_checkout(carts, product_actions(events, CHECKOUT, "checkout_time"))
        .filter(col("checkout_time").isNull() | (col("checkout_time") > deadline))
        .filter(deadline <= events.select(F.max("event_time")).scalar())
        .join(catalog.select("product", "list_price"), "product", "left")
        .select(*SESSION_KEYS, "product", "cart_time", END, "list_price")
    )
