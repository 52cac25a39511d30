"""Structured Streaming jobs for scoring, monitoring and online training.

Each job starts its queries and returns them. When restarted with the same output directory after a
stop or failure, it resumes from its checkpoint without losing or double-counting any point.
"""
