"""Column expressions shared across the library, using only built-in Spark functions."""
