"""Continuous versions of the ingest and summary jobs (Structured Streaming).

Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any time and its output equals the batch job over
everything read so far, with no row counted twice.
"""
