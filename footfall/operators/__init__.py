"""Reusable DataFrame transformations.

To avoid skew, no operator sends all of a user's rows to one task. Rows are first pre-aggregated or partitioned by
time, and only a summary is gathered per key. Its size depends on the time range rather than the event volume.
"""
