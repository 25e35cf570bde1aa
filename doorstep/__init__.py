"""Classify phone measurements as indoor (0) or outdoor (1) with Spark."""

__version__ = "0.1.0"
