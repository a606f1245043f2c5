"""Alerts on new reports about watch-list companies as captured grid rows arrive.

The alerts table is the state: a key is alerted only if no earlier batch
alerted it, so each key is alerted once, also across restarts.  Rows are
assumed to land in capture order, so the first alert carries the earliest
sighting.  A micro-batch writes its alerts to ``alerts/epoch=<id>``; a
replay of a batch that finished writing does nothing, and one that did not
finish ignores what its first attempt left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.reconcile import REPORT_KEY, new_reports
from dossier.operators.records import typed_rows
from dossier.operators.universe import watchlist_filter
from dossier.schemas import LISTING
from dossier.streaming.markers import exists, is_complete

ALERT_COLUMNS = ("country", "version_id", "company_id", "contributor", "headline", "first_seen")
ALERT_DDL = "country string, version_id bigint, company_id bigint, contributor string, headline string, first_seen timestamp"


def first_sightings(
    listing: DataFrame, watchlist: DataFrame, reports: DataFrame, list_id: str, as_of: dt.date
) -> DataFrame:
    """Per new watch-list key, its earliest sighting (ties by page_no, row_idx)."""
    typed = typed_rows(listing.dropDuplicates(["page_id", "row_idx"]), as_of)
    candidates = new_reports(watchlist_filter(typed, watchlist, list_id), reports)
    first = F.min(F.struct("captured_at", "page_no", "row_idx", "page_id", "company_id", "contributor", "headline"))
    return candidates.groupBy(*REPORT_KEY).agg(first.alias("_f")).select(
        "country", "version_id", F.col("_f.company_id").alias("company_id"), F.col("_f.contributor").alias("contributor"),
        F.col("_f.headline").alias("headline"), F.col("_f.captured_at").alias("first_seen"),
    )


class WatchlistAlerts:
    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str, watchlist: DataFrame,
                 reports: DataFrame, list_id: str, as_of: dt.date, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.watchlist = watchlist
        self.reports = reports
        self.list_id = list_id
        self.as_of = as_of
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def alerts_dir(self) -> str:
        return f"{self.state_dir}/alerts"

    def alerted(self, without_epoch: int = -1) -> DataFrame:
        """All alerts, but for those that one batch wrote."""
        if not exists(self.alerts_dir):
            return self.spark.createDataFrame([], ALERT_DDL)
        alerts = self.spark.read.schema(ALERT_DDL + ", epoch int").parquet(self.alerts_dir)
        return alerts.filter(F.col("epoch") != without_epoch).select(*ALERT_COLUMNS)

    def process_batch(self, rows: DataFrame, epoch: int) -> None:
        out = f"{self.alerts_dir}/epoch={epoch}"
        if is_complete(out):
            return
        fresh = first_sightings(rows, self.watchlist, self.reports, self.list_id, self.as_of)
        earlier = self.alerted(without_epoch=epoch).select(*REPORT_KEY)
        fresh.join(earlier, REPORT_KEY, "left_anti").write.mode("overwrite").parquet(out)

    def run_available(self) -> DataFrame:
        reader = self.spark.readStream.schema(LISTING)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        query = (
            reader.parquet(self.source_dir).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.alerted()
