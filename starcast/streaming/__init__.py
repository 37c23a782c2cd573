"""Structured Streaming jobs. Each ``start_*`` function takes streaming DataFrames and an output directory.

Without an ``interval`` a job processes the available data and stops; with one, such as "1 minute", it keeps
running. Restarting with the same directory resumes from the checkpoint. Late ratings must not be dropped, so
no watermark is set: deduplication ids and running aggregates stay in the disk-backed state store.
"""
