"""Queries on the file listing of the analytics cluster."""
