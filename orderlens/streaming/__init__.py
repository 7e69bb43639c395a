"""Structured Streaming jobs over the status feed and new order batches.

Sources are folders where files land (Parquet); every job keeps its progress
and state in a checkpoint folder, so a stopped job resumes where it left off
without losing or repeating input.
"""
