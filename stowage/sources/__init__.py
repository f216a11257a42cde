"""Readers for the input tables. Schemas are declared, never inferred."""
