"""Structured Streaming jobs.

Each consists of a function that starts a query on a streaming DataFrame, and a ``stream_...`` job that
processes all available data in a source table and returns the stored results. Rerunning with the same ``output``
resumes from the checkpoint. No watermarks are set, because rows can arrive months late and must not be dropped.
"""
