"""Spark analytics for the data catalog and replica placement of a distributed storage system."""

__version__ = "0.1.0"
