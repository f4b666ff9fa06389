"""Flag the events that start a session. Duplicate events are ordered consecutively after their first copy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from footfall.functions.clock import seconds_between
from footfall.operators.copies import collapse_duplicates, expand_duplicates
from footfall.operators.scans import LagSpec, with_lag_columns
from footfall.schema import DEFAULT_GAP, EVENT_ORDER, SESSION_KEYS


def gap_boundaries(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Add ``pause_seconds`` since the key's previous event, and ``starts_gap_session`` (0 or 1)."""
    return (
        _add_lag_columns(events, keys, _time=LagSpec("event_time"))
        .withColumns(_gap_boundary_columns(gap))
        .drop("_time")
    )


def change_boundaries(
    events: DataFrame, keys: Sequence[str] = ("user_id",), column: str = "product"
) -> DataFrame:
    """Add ``starts_<column>_session``: 0 if the key's previous event has the same non-null value, else 1."""
    return (
        _add_lag_columns(events, keys, _value=LagSpec(column))
        .withColumns(_change_boundary_columns(column))
        .drop("_value")
    )


def session_boundaries(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Add gap and product boundary flags in one pass. Events with a null category belong to product sessions only."""
    lagged_df = _add_lag_columns(
        events,
        ["user_id"],
        _time=LagSpec("event_time", ["category"]),
        _value=LagSpec("product"),
    )
    gap_columns = {
        name: when(col("category").isNotNull(), expr)
        for name, expr in _gap_boundary_columns(gap).items()
    }
    return lagged_df.withColumns(
        {**gap_columns, **_change_boundary_columns("product")}
    ).drop("_time", "_value")


def _gap_boundary_columns(gap: int) -> dict[str, Column]:
    pause = seconds_between("_time", "event_time")
    return {
        "pause_seconds": pause,
        "starts_gap_session": when(pause <= gap, 0).otherwise(1),
    }


def _change_boundary_columns(column: str) -> dict[str, Column]:
    return {
        f"starts_{column}_session": when(col(column) == col("_value"), 0).otherwise(1)
    }


def _add_lag_columns(
    events: DataFrame, keys: Sequence[str], **lag_specs: LagSpec
) -> DataFrame:
    sort_columns = [
        *EVENT_ORDER,
        *(name for name in events.columns if name not in EVENT_ORDER),
    ]
    deduplicated_df = collapse_duplicates(events)
    # A duplicate's previous event is identical to it, so its lag values need no window computation.
    duplicates_df = deduplicated_df.withColumns(
        {name: col(spec.column) for name, spec in lag_specs.items()}
    )
    expanded_df = expand_duplicates(
        with_lag_columns(deduplicated_df, keys, sort_columns, **lag_specs),
        duplicates_df,
    )
    is_first_copy = col("copy_number") == 1
    lag_columns = {
        name: when(is_first_copy, col(name)).otherwise(col(spec.column))
        for name, spec in lag_specs.items()
    }
    return expanded_df.withColumns(lag_columns).drop("copy_number")
