"""Column expressions shared across operators, using Spark built-in functions where possible."""
