"""Structured Streaming jobs.

Every ``start_*`` function takes a stream, checkpoints its progress and returns the running query.
Functions that take ``(spark, data_dir)`` replay a retained topic through those jobs and return the stored output.
"""
