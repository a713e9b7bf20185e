"""Structured Streaming jobs. Each stores its tables and checkpoint in a single directory.

A job restarted on the same directory resumes without losing or duplicating rows, and its final
result is independent of micro-batch boundaries.
"""
