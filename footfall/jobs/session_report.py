"""The main job: build two sessionized event tables and three reports from raw CSV exports."""

from collections.abc import Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.functions.sessions import readable_session_id
from footfall.jobs.concurrency import run_concurrently
from footfall.operators.bounds import session_bounds
from footfall.operators.copies import detect_skewed_slices
from footfall.operators.numbering import global_session_ids
from footfall.operators.runs import product_sessions
from footfall.operators.spans import (
    cell_labels,
    cell_of,
    event_spans,
    join_labels,
    sessions_from_labels,
)
from footfall.reports.time_spent import (
    median_session_duration,
    top_products,
    user_time_buckets,
)
from footfall.schema import (
    DEFAULT_GAP,
    DEFAULT_TOP_N,
    END,
    EVENT_COLUMNS,
    SESSION_KEYS,
    START,
)
from footfall.sources.csv_events import read_events_csv
from footfall.sources.csv_exports import export_csv
from footfall.sources.events import usable_events
from footfall.sources.files import require_disjoint_paths
from footfall.sources.scratch import checkpoint_rows

Numbering = Literal["keyed", "global"]


def session_report(
    events: DataFrame,
    gap: int = DEFAULT_GAP,
    top_n: int = DEFAULT_TOP_N,
    numbering: Numbering = "keyed",
    exact_median: bool = True,
    cheap_to_reread: bool = False,
) -> dict[str, DataFrame]:
    """Return the five output tables by name. Each session type is computed once, eagerly, and reused downstream.

    With ``numbering="global"``, gap sessions are numbered by one table-wide counter, and the median and buckets use
    the session boundaries it defines. Setting ``cheap_to_reread`` trades an extra scan of the events for one fewer
    shuffle.
    """
    if numbering not in ("keyed", "global"):
        raise ValueError(f"numbering must be 'keyed' or 'global', not {numbering!r}")
    sessionize = (
        _sessionize_with_keyed_ids
        if numbering == "keyed"
        else _sessionize_with_global_ids
    )
    user_events = usable_events(events, ["user_id"])
    skewed = detect_skewed_slices(user_events) if cheap_to_reread else True
    (labelled, sessions), product_events = run_concurrently(
        events.sparkSession,
        lambda: sessionize(usable_events(events), gap),
        lambda: checkpoint_rows(product_sessions(user_events, crowded=skewed)),
    )
    return {
        "gap_sessions": labelled,
        "product_sessions": product_events,
        "median_session_duration": median_session_duration(
            sessions, exact=exact_median
        ),
        "user_time_buckets": user_time_buckets(sessions),
        "top_products": top_products(
            product_events.withColumn("event_count", lit(1)), top_n
        ),
    }


def load_events(spark: SparkSession, input_path: str) -> DataFrame:
    """Read and checkpoint CSV events so they are parsed only once for all downstream tables."""
    return checkpoint_rows(read_events_csv(spark, input_path).select(*EVENT_COLUMNS))


def run_session_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    gap: int = DEFAULT_GAP,
    top_n: int = DEFAULT_TOP_N,
    numbering: Numbering = "keyed",
    exact_median: bool = True,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the five CSV directories under ``output_path`` and return their contents by name."""
    require_disjoint_paths(spark, input_path, output_path)
    tables = session_report(
        load_events(spark, input_path),
        gap,
        top_n,
        numbering,
        exact_median,
        cheap_to_reread=True,
    )
    exports = [
        partial(export_csv, df, f"{output_path}/{name}", single_file)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *exports)))


def build_report_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each top product with its category's median session duration and user time buckets."""
    with_median = tables["top_products"].join(
        tables["median_session_duration"], "category", "left"
    )
    return with_median.join(tables["user_time_buckets"], "category", "left")


def _sessionize_with_keyed_ids(
    events: DataFrame, gap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sessionized events and their session table, both derived from the same cell labels."""
    labels = checkpoint_rows(cell_labels(event_spans(events), SESSION_KEYS, gap))
    labelled = join_labels(
        events.select("*", cell_of("event_time", gap)), labels, SESSION_KEYS
    )
    session_id = readable_session_id(SESSION_KEYS).alias("session_id")
    return labelled.select(
        *events.columns, session_id, START, END
    ), sessions_from_labels(labels, SESSION_KEYS)


def _sessionize_with_global_ids(
    events: DataFrame, gap: int
) -> tuple[DataFrame, DataFrame]:
    labelled = checkpoint_rows(global_session_ids(events, gap))
    return labelled, checkpoint_rows(session_bounds(labelled))
