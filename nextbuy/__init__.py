"""Clickstream analytics and next-purchase recommendation on Apache Spark."""

__version__ = "0.1.0"
