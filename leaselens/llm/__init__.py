"""Prepare text for LLM training: language identification, scoring, deduplication, decontamination, formatting, packing.

The operators are DataFrame-to-DataFrame transformations; ``queries`` applies each one to a directory of
tables. Nothing else in the library depends on this package.
"""
