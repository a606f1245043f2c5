"""Reload a leftover staging CSV into the target table, at most once per file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.sources.csv import csv_scan
from dossier.sources.filesystem import exists, signature
from dossier.sources.keyed_table import KeyedTable

LEDGER_SCHEMA = "path string, files string, rows bigint, consumed_at timestamp"


def _ledger(target: KeyedTable) -> str:
    return f"{target.path}_staging_ledger"


def already_consumed(spark: SparkSession, target: KeyedTable, path: str, files: str) -> bool:
    ledger = _ledger(target)
    if not exists(ledger):
        return False
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).filter((F.col("path") == path) & (F.col("files") == files)).limit(1).count() > 0


def staging_reload(
    spark: SparkSession, path: str, target: KeyedTable, loaded_at: dt.datetime
) -> DataFrame:
    """Read the UTF-16 staging CSV with declared types and upsert it by key.

    A file is consumed once: its path, size and time are recorded in a ledger
    beside the table after the upsert, and a later call for the same file
    reloads nothing.  Another file at that path is loaded.  The file itself is left in place.  Returns the table after
    the upsert.
    """
    files = signature(path) if exists(path) else ""
    if files and not already_consumed(spark, target, path, files):
        batch = csv_scan(spark, path)
        applied, _ = target.upsert(
            batch.withColumn("loaded_at", F.lit(loaded_at)), order=["date_published", "headline", "contributor"]
        )
        rows = applied.count()
        spark.createDataFrame([(path, files, rows, loaded_at)], LEDGER_SCHEMA).write.mode("append").parquet(_ledger(target))
    return target.read()
