"""Look up the named queries and their SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    deliveries,
    estimates,
    feeds,
    journeys,
    labelling,
    learning,
    products,
    session_rules,
    session_tables,
    streams,
    time_spent,
    traffic,
)

_MODULES = (
    labelling,
    time_spent,
    session_tables,
    session_rules,
    traffic,
    journeys,
    products,
    feeds,
    deliveries,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def query_sql(name: str) -> str | None:
    """Return the reference SQL whose result the query must match, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
