"""Batch jobs. Each takes DataFrames and folders, writes its output and returns it as stored.

All jobs are safe to rerun after an interruption: they either overwrite their output or track
which batches they have applied.
"""
