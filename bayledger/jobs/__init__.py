"""Batch jobs that write to caller-supplied paths."""
