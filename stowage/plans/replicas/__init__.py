"""Queries on the replica snapshots, alone or joined with the catalog."""
