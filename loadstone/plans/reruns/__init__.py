"""Catch-up loads, validation and idempotent reruns for tables partitioned by day."""
