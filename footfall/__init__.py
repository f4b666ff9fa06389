"""Clickstream sessionization and time-spent analytics on PySpark.

The most commonly used functions are re-exported here; see the subpackages for the rest.
"""

from footfall.functions.sessions import session_duration
from footfall.jobs.event_logs import run_aggregate_sessions
from footfall.jobs.session_report import run_session_report, session_report
from footfall.operators.boundaries import change_boundaries, gap_boundaries
from footfall.operators.bounds import attach_bounds, session_bounds
from footfall.operators.gaps import aggregate_sessions, gap_session_table, gap_sessions
from footfall.operators.numbering import global_session_ids, keyed_session_ids
from footfall.operators.runs import product_session_table, product_sessions
from footfall.operators.session_tables import (
    collect_session_pages,
    collect_sessions,
    explode_sessions,
    extend_sessions,
    match_sessions,
    merge_sessions,
    usable_sessions,
)
from footfall.reports.time_spent import (
    Buckets,
    median_session_duration,
    time_spent,
    top_products,
    user_time_buckets,
)
from footfall.sources.csv_events import read_events_csv
from footfall.sources.csv_exports import write_csv
from footfall.sources.events import bind_events, usable_events

__all__ = [
    "Buckets",
    "aggregate_sessions",
    "attach_bounds",
    "bind_events",
    "change_boundaries",
    "collect_session_pages",
    "collect_sessions",
    "explode_sessions",
    "extend_sessions",
    "gap_boundaries",
    "gap_session_table",
    "gap_sessions",
    "global_session_ids",
    "keyed_session_ids",
    "match_sessions",
    "median_session_duration",
    "merge_sessions",
    "product_session_table",
    "product_sessions",
    "read_events_csv",
    "run_aggregate_sessions",
    "run_session_report",
    "session_bounds",
    "session_duration",
    "session_report",
    "time_spent",
    "top_products",
    "usable_events",
    "usable_sessions",
    "user_time_buckets",
    "write_csv",
]
