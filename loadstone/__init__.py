"""Batch and streaming ETL on PySpark: idempotent jobs to extract, enrich, validate and load data."""

__version__ = "0.1.0"
