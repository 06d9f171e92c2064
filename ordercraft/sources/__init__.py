"""Declared schemas and readers for the raw tables."""

from ordercraft.sources.schemas import SCHEMAS
from ordercraft.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
