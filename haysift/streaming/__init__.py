"""Incremental versions of the ingestion, scoring and aggregation jobs, built on Structured Streaming.

Each job processes the files that have arrived since its last run with the same ``output_dir``, then stops and returns
its output table. Checkpoints and state are stored in that directory, so a job can be stopped and restarted at any point.
"""
