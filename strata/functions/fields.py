"""Fixed-width field slicing and tolerant scalar parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fixed_field(col: Column, start: int, end: int) -> Column:
    """Zero-based, half-open slice ``[start, end)`` of a string."""
    return F.substring(col, start + 1, end - start)


def join_fields(sep: str, *cols: Column) -> Column:
    """Concatenate fields with a separator (station ids, output keys)."""
    return F.concat_ws(sep, *cols)


def digits_int(col: Column, width: int) -> Column:
    """Integer value of exactly ``width`` ASCII digits, else null."""
    return F.when(col.rlike(f"^[0-9]{{{width}}}$"), col.cast("int"))


def signed_int(col: Column, digits: int) -> Column:
    """Integer of an explicit sign followed by ``digits`` digits, else null."""
    return F.when(col.rlike(f"^[+-][0-9]{{{digits}}}$"), col.cast("int"))


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal; a Python datetime keeps its wall clock in any session time zone."""
    if isinstance(value, Column):
        return value
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def wall_clock(year: Column, month: Column, day: Column,
               hour: Column, minute: Column, second: Column) -> Column:
    """A ``timestamp_ntz`` from parts; null when they name no real time."""
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
