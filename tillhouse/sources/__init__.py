"""Operational data sources: databases, captured change feeds, warehouse tables and CSV files."""

from tillhouse.sources.base import Source
from tillhouse.sources.feed import ChangeFeed
from tillhouse.sources.stored import StoredSource, open_source

__all__ = ["ChangeFeed", "Source", "StoredSource", "open_source"]
