"""Row frame helpers for ordered windows."""

from pyspark.sql import Window, WindowSpec


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition. Keeping the ordering lets Spark evaluate all frames in one pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
