"""Serialization support for the few steps that run NumPy code on executors."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Task = TypeVar("Task", bound=Callable)


def runs_on_executors(function: Task) -> Task:
    """Register the function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
