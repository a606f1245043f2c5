"""Report accepted reports whose document has not landed in time, as captures and files stream in.

Captured grid rows and landed files are two streams, each in order of time.
A report stays open until a file lands or its deadline has passed in both
streams; then it is settled for good.  Files are remembered only while a report
captured later could still need them.  So the state holds a few days of both
streams, however long they run, beside the keys of settled reports.

Each micro-batch writes its state, and what it found missing, under its own
number, from the state of the batch before it.  A replayed batch writes the same
again, so each report is returned once, also across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.dates import utc_date
from dossier.operators.payloads import report_files
from dossier.operators.reconcile import REPORT_KEY, first_accepted, new_reports
from dossier.operators.records import typed_rows
from dossier.schemas import BINARY_FILES, LISTING
from dossier.sources.filesystem import exists

OPEN = (
    "country string, version_id long, captured_at timestamp, page_no int, row_idx int, page_id long, company_id long, "
    "contributor string, headline string, capture_day date"
)
FILES = "version_id long, landed_at timestamp"
CLOCKS = "captured timestamp, landed timestamp"
SETTLED = "country string, version_id long"
MISSING = (
    "country string, version_id long, company_id long, contributor string, headline string, captured_at timestamp, "
    "deadline timestamp"
)


class MissingDocuments:
    def __init__(
        self,
        spark: SparkSession,
        listing_dir: str,
        files_dir: str,
        state_dir: str,
        reports: DataFrame,
        company_map: DataFrame,
        company_info: DataFrame,
        blocked_contributors=(),
        lookback_days: int = 2,
        wait_days: int = 2,
    ):
        self.spark = spark
        self.listing_dir, self.files_dir, self.state_dir = listing_dir, files_dir, state_dir.rstrip("/")
        self.reports, self.company_map, self.company_info = reports, company_map, company_info
        self.blocked_contributors = blocked_contributors
        self.lookback_days, self.wait_days = lookback_days, wait_days

    def _stored(self, name: str, schema: str, epochs) -> DataFrame:
        """The rows of a state table from the batches for which ``epochs`` holds."""
        path = f"{self.state_dir}/{name}"
        if not exists(path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, epoch int").parquet(path)
        return rows.filter(epochs(F.col("epoch"))).drop("epoch")

    def _store(self, df: DataFrame, name: str, schema: str, epoch: int) -> DataFrame:
        path = f"{self.state_dir}/{name}/epoch={epoch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def missing(self) -> DataFrame:
        """All reports found missing so far."""
        return self._stored("missing", MISSING, lambda epoch: epoch.isNotNull())

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        def last(x):
            return x == epoch - 1

        seen = batch.agg(F.max("captured_at").alias("captured"), F.max("modificationTime").alias("landed"))
        clocks = seen.union(self._stored("clocks", CLOCKS, last)).agg(
            F.max("captured").alias("captured"), F.max("landed").alias("landed")
        )
        clocks = self._store(clocks, "clocks", CLOCKS, epoch).first()

        typed = typed_rows(batch.filter("captured_at IS NOT NULL"), dt.date(1970, 1, 1)).withColumn("source", F.lit(0))
        settled = self._stored("settled", SETTLED, lambda x: x < epoch)
        fresh = first_accepted(
            new_reports(typed, self.reports), self.company_map, self.company_info, self.blocked_contributors,
            lookback_days=self.lookback_days,
        ).join(settled, REPORT_KEY, "left_anti")
        names = self.spark.createDataFrame([], OPEN).columns
        waiting = self._stored("open", OPEN, last).unionByName(fresh.select(*names))
        waiting = waiting.groupBy(*REPORT_KEY).agg(F.min(F.struct(*names[2:])).alias("_first")).select(*REPORT_KEY, "_first.*")

        landed = report_files(batch.filter("modificationTime IS NOT NULL")).select(
            "version_id", F.col("modificationTime").alias("landed_at")
        )
        files = self._store(self._stored("files_seen", FILES, last).union(landed).distinct(), "files", FILES, epoch)

        wait = F.make_interval(hours=F.lit(24 * self.wait_days))
        start = F.unix_date(F.date_sub("capture_day", self.lookback_days)) * 86_400
        dated = waiting.withColumns({"deadline": F.col("captured_at") + wait, "_start": F.timestamp_seconds(start)})
        in_time = dated.join(files, "version_id").filter(F.col("landed_at").between(F.col("_start"), F.col("deadline")))
        in_time = in_time.select(*REPORT_KEY).distinct().withColumn("_landed", F.lit(True))
        over = F.coalesce(F.col("deadline") < F.least(F.lit(clocks.captured), F.lit(clocks.landed)), F.lit(False))
        if clocks.captured is None or clocks.landed is None:
            over = F.lit(False)
        judged = dated.join(in_time, REPORT_KEY, "left").withColumn(
            "_state", F.when(F.col("_landed"), "landed").when(over, "missing").otherwise("open")
        )
        judged_schema = f"{OPEN}, deadline timestamp, _start timestamp, _landed boolean, _state string"
        judged = self._store(judged, "judged", judged_schema, epoch)

        self._store(judged.filter("_state = 'open'").select(*names), "open", OPEN, epoch)
        # Later captures look back this far at most.
        needed = F.lit(True)
        if clocks.captured is not None:
            needed = utc_date("landed_at") >= F.date_sub(utc_date(F.lit(clocks.captured)), self.lookback_days)
        self._store(files.filter(needed), "files_seen", FILES, epoch)
        self._store(judged.filter("_state = 'missing'").select(*self.spark.createDataFrame([], MISSING).columns), "missing", MISSING, epoch)
        self._store(judged.filter("_state <> 'open'").select(*REPORT_KEY), "settled", SETTLED, epoch)

    def run_available(self) -> DataFrame:
        """Process everything that has landed, then stop; returns all reports found missing so far."""
        rows = self.spark.readStream.schema(LISTING).parquet(self.listing_dir)
        files = self.spark.readStream.schema(BINARY_FILES).parquet(self.files_dir).select("path", "modificationTime", "length")
        query = (
            rows.unionByName(files, allowMissingColumns=True).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.missing()
