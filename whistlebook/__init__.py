"""Whistlebook: football officiating analytics on Spark, from stored match pages to referee rankings."""

__version__ = "0.1.0"
