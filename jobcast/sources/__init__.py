"""Declared schemas and readers for the workload's input tables."""

from jobcast.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
