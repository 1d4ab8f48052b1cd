"""Stable row identifiers derived from a row's source position."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def source_row_id(*position: Column | str) -> Column:
    """A hex id from the source position (e.g. topic, partition, offset).

    Unlike a random UUID it is the same on every rerun or replay, so a
    replayed message maps onto the row it produced before.
    """
    return F.sha2(F.concat_ws("\u0001", *[F.col(c) if isinstance(c, str) else c
                                          for c in position]), 256).substr(1, 32)
