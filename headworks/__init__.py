"""Spark jobs for urban water utilities: a star schema, reports, models and streaming pipelines."""

__version__ = "0.1.0"
