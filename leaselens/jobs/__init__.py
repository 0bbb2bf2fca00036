"""Batch jobs. Each reads stored tables, applies operators and commits its result atomically.

All jobs are idempotent, so they can safely be rerun after an interruption.
"""
