"""Structured Streaming jobs that read from landing directories.

No job sets a watermark: polls can arrive days late and reservations are dated 1970, and neither may be dropped.
"""
