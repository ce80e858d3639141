"""Readers and writers: typed table scans, external CSV tables, JSON range
responses, exposition text, process logs, file listings and JDBC pulls."""

from fleetlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
