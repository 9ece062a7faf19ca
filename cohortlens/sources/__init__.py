"""Readers for the raw tables and the event export file."""

from cohortlens.sources.tables import (
    DECLARED_COLUMNS,
    bind_columns,
    load_raw_sources,
    read_source,
)

__all__ = ["DECLARED_COLUMNS", "bind_columns", "load_raw_sources", "read_source"]
