"""Batch jobs that write files or maintain stored tables. All jobs are safe to rerun."""
