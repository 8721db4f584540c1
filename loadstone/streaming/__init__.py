"""Structured Streaming jobs over file sources.

Each job processes micro-batches idempotently. Combined with Spark's checkpointing, this gives
exactly-once results no matter where a job is interrupted. No job drops late data.
"""
