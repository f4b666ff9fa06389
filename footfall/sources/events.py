"""Conform a table to the five-column event schema and keep the rows that are valid for sessionization."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from footfall.functions.clock import as_column, whole_seconds
from footfall.schema import EVENT_COLUMNS, SESSION_KEYS


def bind_events(
    df: DataFrame, column_mapping: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Cast a DataFrame to the event schema, dropping rows with a null or unparseable timestamp.

    ``column_mapping`` maps event columns to source column names or expressions. Unmapped columns are resolved by name.
    """
    column_mapping = dict(column_mapping or {})
    if unknown := sorted(column_mapping.keys() - set(EVENT_COLUMNS)):
        raise ValueError(f"not event columns: {', '.join(unknown)}")

    def cast_column(name: str) -> Column:
        source = as_column(column_mapping.get(name, name))
        return source.try_cast(
            "timestamp_ntz" if name == "event_time" else "string"
        ).alias(name)

    return usable_events(df.select(*map(cast_column, EVENT_COLUMNS)), required=())


def usable_events(
    events: DataFrame, required: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Drop events with a null timestamp or ``required`` column, and truncate timestamps to whole seconds.

    The session operators expect their input in this form, with their keys among the required columns.
    """
    all_not_null = reduce(and_, map(isnotnull, ("event_time", *required)))
    return events.filter(all_not_null).withColumn(
        "event_time", whole_seconds("event_time")
    )
