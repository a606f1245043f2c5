"""Join helpers that keep hot unmatched keys out of one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of join groups rows that can never match are scattered over.
SPREAD_GROUPS = 4096
SPREAD = "_spread"


def spread_key(never_matches, *cols: str):
    """0 for rows that may match; a hash of ``cols`` for rows that never match.

    Added to a shuffle join's key, it scatters a hot group of unmatched rows
    (no version id, no single company) over many tasks, while rows that can
    match keep the plain key's partitioning.
    """
    return F.when(never_matches, F.pmod(F.xxhash64(*cols), F.lit(SPREAD_GROUPS))).otherwise(F.lit(0)).cast("long")


def flag_matches(
    fact: DataFrame,
    keys_df: DataFrame,
    keys: list[str],
    flag: str,
    never_matches=None,
    spread_by: tuple[str, ...] = (),
) -> DataFrame:
    """``fact`` plus boolean ``flag``: whether its key occurs in ``keys_df``.

    Duplicates in ``keys_df`` never repeat a fact row.  Adaptive execution
    chooses the join from the measured size of the lookup.  ``never_matches``
    rows are scattered with a spread key (see ``spread_key``), so that a hot
    unmatched group does not land in one task.
    """
    lookup = keys_df.select(*keys).dropna().distinct().withColumn(flag, F.lit(True))
    if never_matches is not None:
        joined = fact.withColumn(SPREAD, spread_key(never_matches, *spread_by)).join(
            lookup.withColumn(SPREAD, F.lit(0).cast("long")), keys + [SPREAD], "left"
        ).drop(SPREAD)
    else:
        joined = fact.join(lookup, keys, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def not_in(col, values) -> "F.Column":
    """Null-tolerant negated membership: null stays null, an empty set excludes nothing."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~col.isin(values)
