"""Structured Streaming jobs.

Each job stores its checkpoint and output in one directory. ``start`` runs the job continuously,
``catch_up`` processes all available data and stops, and ``read`` returns the current result as a batch
DataFrame.
"""
