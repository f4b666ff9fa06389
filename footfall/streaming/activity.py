"""Sliding-window activity metrics and cart-to-checkout matching over an out-of-order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from footfall.functions.clock import (
    HOUR,
    truncate_to_day,
    explode_date_range,
    from_epoch_seconds,
    add_seconds,
    seconds_between,
    time_bucket,
)
from footfall.jobs.concurrency import run_concurrently
from footfall.operators.joins import union_by_name
from footfall.reports.journeys import product_actions, with_next_checkout
from footfall.schema import CART_ADD, CHECKOUT, DEFAULT_GAP
from footfall.sources.events import usable_events
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.store import Table, partition_names
from footfall.streaming.job import StreamJob

PRESENCE = Table(
    "presence",
    "category string, step_start timestamp_ntz, user_id string",
    lambda: truncate_to_day("step_start"),
)
WINDOWS = Table(
    "windows",
    "category string, window_start timestamp_ntz, event_count bigint, users bigint, checkouts bigint",
    lambda: truncate_to_day("window_start"),
    counters=["event_count", "users", "checkouts"],
)
CHECKOUTS = Table(
    "checkouts",
    "user_id string, product string, checkout_time timestamp_ntz",
    lambda: truncate_to_day("checkout_time"),
)
CARTS = Table(
    "carts",
    "user_id string, product string, cart_time timestamp_ntz, checkout_time timestamp_ntz",
    lambda: truncate_to_day("cart_time"),
)


class CategoryActivityStream(StreamJob):
    """Maintains event, exact distinct user and checkout counts for ``length``-second windows sliding by ``step``.

    The active users of each step are stored, so a batch only counts users that are new to a window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = HOUR,
        step: int = HOUR // 4,
    ):
        if step <= 0 or length <= 0 or length % step:
            raise ValueError(
                f"length must be a positive multiple of step, got {length} and {step}"
            )
        super().__init__(spark, folder)
        self._length, self._step = length, step
        self.store.require_setting("windows", (length, step))

    def absorb(self, batch: DataFrame) -> None:
        step_start = from_epoch_seconds(
            time_bucket("event_time", self._step) * self._step
        ).alias("step_start")
        batch_counts = checkpoint_rows(
            usable_events(batch, ["category"])
            .groupBy("category", step_start, "user_id")
            .agg(
                count("*").alias("event_count"),
                count_if(col("event_type") == CHECKOUT).alias("checkouts"),
            )
        )
        overlap = self._length - self._step
        overlapping_days = explode_date_range(
            add_seconds("step_start", -overlap), add_seconds("step_start", overlap)
        )
        stored_presence = self.store.read(
            PRESENCE, partition_names(batch_counts, overlapping_days)
        )
        known_users = stored_presence.join(
            batch_counts, ["category", "user_id"], "left_semi"
        ).withColumn("known", lit(1))

        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name) for name in ("event_count", "checkouts")
        ]
        window_deltas = (
            union_by_name(batch_counts, known_users)
            .withColumn("lead", explode(lit(list(range(0, self._length, self._step)))))
            .groupBy(
                "category",
                add_seconds("step_start", -col("lead")).alias("window_start"),
                "user_id",
            )
            .agg(*sum_exprs, (count("known") == 0).alias("is_new"))
            .groupBy("category", "window_start")
            .agg(
                *sum_exprs,
                count_if(col("is_new") & isnotnull("user_id")).alias("users"),
            )
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.append(WINDOWS, window_deltas),
            lambda: self.store.append(PRESENCE, batch_counts),
        )

    def result(self) -> DataFrame:
        return self.store.read(WINDOWS)


class CartCheckoutStream(StreamJob):
    """Matches each cart addition to the first checkout for that user and product within the gap, or null.

    Either event may arrive first. Each batch recomputes the cart matches for the days its rows can affect.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = DEFAULT_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        self.store.require_setting("gap", gap)

    def absorb(self, batch: DataFrame) -> None:
        actions = checkpoint_rows(
            usable_events(batch, ["user_id"]).filter(
                col("event_type").isin(CART_ADD, CHECKOUT)
            )
        )
        cart_days = partition_names(
            actions,
            explode_date_range(add_seconds("event_time", -self._gap), "event_time"),
        )
        checkout_days = partition_names(
            actions,
            explode_date_range("event_time", add_seconds("event_time", self._gap)),
        )
        new_checkouts = product_actions(actions, CHECKOUT, "checkout_time").distinct()

        # Each stored cart already holds its earliest matching checkout, which only a new checkout can supersede.
        stored_carts = self.store.read(CARTS, cart_days)
        carts = union_by_name(
            stored_carts.drop("checkout_time"),
            product_actions(actions, CART_ADD, "cart_time"),
        ).distinct()
        checkouts = union_by_name(
            stored_carts.drop("cart_time").dropna(),
            self.store.read(CHECKOUTS, checkout_days),
            new_checkouts,
        )
        checkout_within_gap = when(
            seconds_between("cart_time", "checkout_time") <= self._gap,
            col("checkout_time"),
        )
        updated_carts = with_next_checkout(carts, checkouts).withColumn(
            "checkout_time", checkout_within_gap
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.replace(CARTS, updated_carts, cart_days),
            lambda: self.store.append(CHECKOUTS, new_checkouts),
        )

    def result(self) -> DataFrame:
        return self.store.read(CARTS)
