"""Batch jobs that read from and write to directories. Each is safe to rerun after an interruption."""
