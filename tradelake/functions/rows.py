"""Digests that stand for whole rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Iterable[str]) -> Column:
    """128 bits that tell rows apart by the given columns; null and '' differ, equal values are equal."""
    # The hash passes over nulls, so each column's presence is hashed too.
    values = [part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))
