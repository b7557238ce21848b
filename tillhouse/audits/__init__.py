"""Audits of source data quality and incremental load correctness."""
