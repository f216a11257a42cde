"""Queries that read the tables under a root folder and return a DataFrame, without writing any output."""
