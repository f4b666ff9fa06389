"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def interval_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open interval."""
    depth_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(depth_deltas[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``. An element over budget gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop
