"""Incrementally update features, predictions, metrics and summaries with Structured Streaming.

Each function returns a stream writer with exactly-once output across restarts; run it with ``runs.start``.
Late-arriving rows are never dropped.
"""
