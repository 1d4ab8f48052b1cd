"""JSON encode and decode of message payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType


def decode_json(col: Column, schema: DataType | str) -> Column:
    """Parse JSON text to a typed value; text that does not parse gives null."""
    return F.from_json(col, schema, {"mode": "PERMISSIVE"})


def encode_json(*cols: Column | str) -> Column:
    """One JSON object from the given columns, writing nulls as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
