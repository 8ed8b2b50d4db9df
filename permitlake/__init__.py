"""Compliance and fraud analytics for driving-licence records, on Apache Spark."""

__version__ = "1.0.0"
