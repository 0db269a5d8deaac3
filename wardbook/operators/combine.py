"""Combining small aggregates without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into a single row.

    Written as a union followed by one global aggregate instead of a chain
    of cross joins: each input contributes its own columns and nulls for the
    others, and ``max`` keeps the one value per column.
    """
    cols: list[str] = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def stack(*frames: DataFrame) -> DataFrame:
    """Stack report parts with aligned columns (missing ones become null)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
