"""Descriptive statistics, word frequencies and movie recommendations as Spark jobs."""

__version__ = "0.1.0"
