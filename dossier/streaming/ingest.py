"""Incremental ingest of captured pages with Structured Streaming.

The target table is the state, as in the batch job: each micro-batch runs
the daily load against the table as it stands, so a report committed by
an earlier batch counts as loaded.  There is no watermark (it would
forget old keys).  A micro-batch is made idempotent in three steps: its
accepted rows are written to ``accepted/epoch=<id>`` before any effect;
documents are written and rows upserted from that frozen copy; then a
commit marker is written.  A replayed batch that already has its marker
does nothing; one that stopped half-way reuses its frozen rows, rewrites
identical bytes and repeats an upsert that changes nothing.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.config import LoadParams
from dossier.operators.records import typed_rows
from dossier.plans.evaluate import evaluate
from dossier.plans.load import FAILURE, split_pages, store_documents, upsert_stored
from dossier.schemas import ACCEPTED_COLUMNS, ACCEPTED_DDL, RESULT_PAGES
from dossier.session import new_run_dir
from dossier.sources.filesystem import open_fs
from dossier.sources.keyed_table import KeyedTable
from dossier.sources.store import ObjectStore
from dossier.streaming.markers import exists, is_complete, mark


class IncrementalIngest:
    """Pages landing in ``source_dir`` ingested batch by batch into ``target``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        company_map: DataFrame,
        company_info: DataFrame,
        payloads: DataFrame,
        target: KeyedTable,
        store: ObjectStore,
        params: LoadParams,
        loaded_at: dt.datetime,
        max_files_per_trigger: int | None = None,
        watchlist: DataFrame | None = None,
    ):
        self.spark = spark
        self.watchlist = watchlist
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.company_map = company_map
        self.company_info = company_info
        self.payloads = payloads
        self.target = target
        self.store = store
        self.params = params
        self.loaded_at = loaded_at
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def _accepted_dir(self, epoch: int) -> str:
        return f"{self.state_dir}/accepted/epoch={epoch}"

    def _commit_marker(self, epoch: int) -> str:
        return f"{self.state_dir}/commits/{epoch}"

    def select_rows(self, pages: DataFrame, work_dir: str) -> DataFrame:
        """The batch's accepted rows against the target as it stands."""
        rows, _ = split_pages(self.spark, pages, self.params, work_dir)
        typed = typed_rows(rows, self.params.as_of)
        return evaluate(
            typed, self.company_map, self.company_info,
            self.target.read_matching(typed.select("country", "version_id")), self.payloads, self.params, keep_rejected=False, watchlist=self.watchlist,
        )

    def freeze(self, pages: DataFrame, epoch: int) -> DataFrame:
        """Write the batch's accepted rows once; a replay reads the same rows back."""
        frozen = self._accepted_dir(epoch)
        if not is_complete(frozen):
            work = new_run_dir(self.spark, f"stream-epoch-{epoch}")
            self.select_rows(pages, work).write.mode("overwrite").parquet(frozen)
        return self.spark.read.parquet(frozen)

    def write_documents(self, accepted: DataFrame, epoch: int) -> DataFrame:
        """Write the batch's documents (identical bytes on a replay); keeps and returns the rows that are stored."""
        outcome = store_documents(accepted, self.payloads, self.store, new_run_dir(self.spark, f"stream-docs-{epoch}"))
        stored = f"{self.state_dir}/stored/epoch={epoch}"
        outcome.filter(F.col(FAILURE).isNull()).drop(FAILURE).write.mode("overwrite").parquet(stored)
        return self.spark.read.schema(accepted.schema).parquet(stored)

    def apply(self, accepted: DataFrame, epoch: int) -> None:
        """Documents first, then the upsert."""
        upsert_stored(self.write_documents(accepted, epoch), self.target, self.loaded_at)

    def process_batch(self, pages: DataFrame, epoch: int) -> None:
        if exists(self._commit_marker(epoch)):
            return
        accepted = self.freeze(pages, epoch)
        self.apply(accepted, epoch)
        mark(self._commit_marker(epoch))

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(RESULT_PAGES)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.source_dir)

    def run_available(self) -> None:
        """Process everything that has landed, then stop (``availableNow``)."""
        query = (
            self.stream().writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def added(self) -> DataFrame:
        """Rows added to the target by committed batches."""
        if not exists(f"{self.state_dir}/stored"):
            return self.spark.createDataFrame([], ACCEPTED_DDL)
        rows = self.spark.read.parquet(f"{self.state_dir}/stored")
        committed = [int(e) for e in self._committed_epochs()]
        return rows.filter(F.col("epoch").isin(committed)).select(*ACCEPTED_COLUMNS)

    def _committed_epochs(self) -> list[str]:
        fs, base = open_fs(f"{self.state_dir}/commits")
        if fs.get_file_info(base).type == pafs.FileType.NotFound:
            return []
        return [info.base_name for info in fs.get_file_info(pafs.FileSelector(base)) if info.base_name.isdigit()]
