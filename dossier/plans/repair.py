"""Repair keys the target holds more than once, keeping each key's latest copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.operators.reconcile import REPORT_KEY, duplicate_report_keys
from dossier.sources.keyed_table import KeyedTable


def repair_duplicate_keys(target: KeyedTable) -> DataFrame:
    """Rewrite the partitions holding repeated keys so that each key keeps one row.

    The kept row is the latest by ``loaded_at`` (then the greatest by the
    other columns).  Only repeated keys form the batch, and the upsert
    replaces all of a key's rows, so untouched partitions are not
    rewritten.  Returns the table after the repair.
    """
    current = target.read()
    repeated = duplicate_report_keys(current).select(*REPORT_KEY)
    copies = current.join(repeated, REPORT_KEY, "left_semi")
    target.upsert(copies, order=["loaded_at"])
    return target.read()
