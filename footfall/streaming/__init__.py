"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive days late and must still be counted, and one user can account for a third of a batch. A watermark
would drop the late events, and state keyed by user would send the hot key to a single task. Instead, each micro-batch
uses the same operators as a batch job, and state is stored in Parquet tables updated in one transaction per batch.
Sessions and totals are updated with signed deltas, so write volume is roughly proportional to the size of the change.
Each batch's checkpoints are deleted when it ends.
"""
