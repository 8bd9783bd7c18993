"""Spark-based performance analytics for profiler captures, from a single run to a whole fleet."""

__version__ = "0.1.0"
