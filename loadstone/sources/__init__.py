"""Readers and writers for files, file-based tables and databases."""
