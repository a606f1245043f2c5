"""Combining batches of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_batches(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of both batches matched by column name, duplicates kept (no shuffle)."""
    return first.unionByName(second.select(*first.columns))
