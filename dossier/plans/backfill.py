"""Backfill: store up to N catalog reports the target lacks, then a full daily run."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.config import BackfillParams, LoadParams
from dossier.functions.keys import object_key
from dossier.operators.filters import backfill_eligible
from dossier.operators.metrics import MISSING_BUCKET, elapsed_columns
from dossier.operators.payloads import file_choice
from dossier.operators.reconcile import backfill_order, REPORT_KEY, backfill_batch, missing_reports
from dossier.plans.load import _materialize, daily_ingest, store_and_upsert
from dossier.sources.keyed_table import KeyedTable
from dossier.sources.store import ObjectStore

BACKFILL_COLUMNS = (
    "country", "version_id", "contributor", "analyst", "date_published", "company_id",
    "headline", "report_type", "pages", "object_key",
)


@dataclass
class BackfillResult:
    stored: DataFrame
    failed: DataFrame


def backfill(
    spark: SparkSession,
    catalog: DataFrame,
    company_map: DataFrame,
    company_info: DataFrame,
    payloads: DataFrame,
    target: KeyedTable,
    store: ObjectStore,
    params: BackfillParams,
    work_dir: str,
    loaded_at: dt.datetime,
) -> BackfillResult:
    """Fill catalog gaps up to ``params.n``; a failed candidate still uses its slot.

    The first n candidates are chosen before any file is consulted (a
    top-k over the gap query).  Candidates without a ready PDF are reported
    with their reason; the rest are stored and upserted.
    """
    recent = backfill_eligible(catalog, params.start_date, params.excluded_contributors, params.excluded_version_ids)
    missing = missing_reports(
        catalog, target.read_matching(recent.select("version_id")), company_map, company_info,
        params.start_date, params.excluded_contributors, params.excluded_version_ids,
    )
    batch = _materialize(backfill_batch(missing, params.n), f"{work_dir}/batch")
    first = Window.partitionBy(*REPORT_KEY).orderBy(*backfill_order())
    files = file_choice(payloads, batch).select("version_id", F.col("status").alias("file_status"), "path")
    candidates = (
        batch.withColumn("_n", F.row_number().over(first))
        .join(files, "version_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_n") > 1, "repeat_key")
            .when(F.col("file_status").isNull(), "payload_missing")
            .when(F.col("file_status") == "rejected", "payload_rejected")
            .when(F.col("file_status") == "needs_conversion", "needs_conversion"),
        )
        .withColumn("object_key", object_key("country", "company_id", "version_id"))
    )
    candidates = _materialize(candidates, f"{work_dir}/candidates")
    ready = candidates.filter(F.col("reason").isNull())
    stored, unstored = store_and_upsert(ready, payloads, target, store, work_dir, loaded_at)
    return BackfillResult(
        stored=stored.select(*BACKFILL_COLUMNS),
        failed=candidates.filter(F.col("reason").isNotNull()).unionByName(unstored).select(*BACKFILL_COLUMNS, "reason"),
    )


@dataclass
class FullRunResult:
    counts: DataFrame
    summary: DataFrame


def full_run(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    company_map: DataFrame,
    company_info: DataFrame,
    payloads: DataFrame,
    target: KeyedTable,
    store: ObjectStore,
    load: LoadParams,
    fill: BackfillParams,
    quota: int,
    work_dir: str,
    loaded_at: dt.datetime,
) -> FullRunResult:
    """Daily load, then backfill with the remaining quota, then counts and a run summary.

    The daily batch is committed before gaps are searched, so the backfill
    never picks a report the daily load just stored.  The quota is the only
    value brought to the driver.  A failure is recorded in the summary
    with status ``error`` and then raised.
    """
    started = time.monotonic()
    try:
        daily = daily_ingest(
            spark, pages, company_map, company_info, payloads, target, store, load, f"{work_dir}/daily", loaded_at
        )
        stored_daily = daily.accepted.count()
        remaining = max(0, quota - stored_daily)
        if remaining > 0:
            params = BackfillParams(fill.start_date, fill.excluded_contributors, fill.excluded_version_ids, remaining)
            filled = backfill(
                spark, catalog, company_map, company_info, payloads, target, store, params,
                f"{work_dir}/backfill", loaded_at,
            ).stored
        else:
            filled = None
        countries = list(load.countries) if load.countries is not None else [
            r[0] for r in daily.accepted.select("country").distinct().orderBy("country").collect()
        ]
        wanted = spark.createDataFrame([(c,) for c in countries], "country string")
        per_country = daily.accepted.groupBy("country").agg(F.count(F.lit(1)).alias("stored_reports"))
        counts = wanted.join(per_country, "country", "left").select(
            "country", F.coalesce("stored_reports", F.lit(0)).cast("bigint").alias("stored_reports")
        )
        backfilled = (
            filled.agg(F.count(F.lit(1)).cast("bigint").alias("stored_reports"))
            if filled is not None
            else spark.createDataFrame([(0,)], "stored_reports bigint")
        ).select(F.lit(MISSING_BUCKET).alias("country"), "stored_reports")
        counts = _materialize(counts.unionByName(backfilled), f"{work_dir}/counts")
        status = "completed"
    except Exception:
        _summary(spark, None, time.monotonic() - started, "error", work_dir)
        raise
    summary = _summary(spark, counts, time.monotonic() - started, status, work_dir)
    return FullRunResult(counts=counts, summary=summary)


def _summary(spark, counts, elapsed: float, status: str, work_dir: str) -> DataFrame:
    base = (
        counts.agg(F.sum("stored_reports").cast("bigint").alias("total"))
        if counts is not None
        else spark.createDataFrame([(None,)], "total bigint")
    )
    summary = base.select("total", *elapsed_columns(F.lit(float(elapsed))), F.lit(status).alias("status"))
    return _materialize(summary, f"{work_dir}/summary")
