"""Readers for the project's tables and text files, and text sinks."""

from tessera.sources.tables import read_table, TABLES
from tessera.sources.text import scan_text

__all__ = ["read_table", "TABLES", "scan_text"]
