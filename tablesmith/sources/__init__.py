"""Readers and writers: tables, files, databases and layouts."""

from tablesmith.sources.tables import SCHEMAS, load, table_path

__all__ = ["SCHEMAS", "load", "table_path"]
