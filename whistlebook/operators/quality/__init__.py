"""Data quality tests, audits, reconciliation and profiling. These report issues without modifying the data."""
