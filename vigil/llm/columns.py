"""Schemas of tables that pass their rows through Python."""

from __future__ import annotations

from pyspark.sql.types import StructType


def extended(schema: StructType, ddl: str) -> StructType:
    """A schema with more columns, given as ``name type, ...``."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])
