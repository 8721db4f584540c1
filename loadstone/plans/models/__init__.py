"""Spark ML models that generate predictions for the warehouse."""
