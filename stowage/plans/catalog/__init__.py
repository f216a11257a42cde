"""Queries that use only the catalog."""
