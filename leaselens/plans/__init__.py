"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified. Plans that run a job use a temporary registry in the shared scratch
directory and return the job's saved output, which shows exactly what the job would do to the input tables.
"""
