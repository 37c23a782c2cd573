"""Batch jobs. Each takes DataFrames or paths and an output directory, and is safe to rerun after an interruption."""
