"""Daybook turns a log of versioned records into daily history tables with Spark."""

__version__ = "0.1.0"
