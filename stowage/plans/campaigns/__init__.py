"""Queries on campaign size, placement and relationships."""
