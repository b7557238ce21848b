"""A PySpark retail data warehouse: CDC ingestion, refreshes with quality gates, SCD history, audits and reports."""
