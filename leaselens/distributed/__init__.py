"""Skew-resistant DataFrame utilities for data where one key holds a large share of the rows."""
