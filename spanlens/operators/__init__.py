"""Skew-safe, profiler-agnostic operators: interval joins, ordered scans and graph algorithms."""
