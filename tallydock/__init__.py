"""Spark jobs for a wholesale data warehouse: convert, load and audit delimited files, and report on the tables."""

__version__ = "0.1.0"
