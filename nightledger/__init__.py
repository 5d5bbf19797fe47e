"""Nightly loading, fraud reporting and analysis of a bank's card warehouse, on Apache Spark."""

__version__ = "0.1.0"
