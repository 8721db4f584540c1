"""Inventory reports for the object store's staging area."""
