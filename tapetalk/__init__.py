"""Spark jobs and reports for exchange trades and social media posts."""

__version__ = "0.1.0"
