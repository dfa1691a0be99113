"""Batch jobs that chain operators and persist their results: ingestion, publishing, tests and refreshes."""
