"""Running counts of page outcomes per country and capture day, as pages stream in.

The aggregation state lives in the stream's checkpoint; each micro-batch
emits the updated totals of the (country, day) groups it touched
(``update`` mode), which are upserted into a small keyed table.  Late
pages for a day already reported update that day, because no watermark
drops old groups (their number is bounded by countries x days).  A
replayed batch re-emits the same totals, so the upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.config import DEFAULT_COUNTRY_ALIASES, DEFAULT_GRID_ID
from dossier.functions.dates import utc_date
from dossier.schemas import RESULT_PAGES
from dossier.sources.keyed_table import KeyedTable
from dossier.sources.pages import parse_pages, scope_ok_column

COUNTS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("results", T.LongType()),
    T.StructField("empty", T.LongType()),
    T.StructField("unreadable", T.LongType()),
    T.StructField("scope_failures", T.LongType()),
])


def page_outcome_counts(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID, aliases=DEFAULT_COUNTRY_ALIASES) -> DataFrame:
    """Counts per (country, UTC day of capture) of each status and of scope failures."""
    parsed = parse_pages(pages, grid_id).select(
        "country", utc_date("captured_at").alias("day"), "status", scope_ok_column(aliases).alias("scope_ok")
    )
    count_if = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return parsed.groupBy("country", "day").agg(
        count_if(F.col("status") == "results").alias("results"),
        count_if(F.col("status") == "empty").alias("empty"),
        count_if(F.col("status") == "unreadable").alias("unreadable"),
        count_if(~F.col("scope_ok")).alias("scope_failures"),
    )


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COUNTS_SCHEMA, keys=("country", "day"), partition_by=("country",))


def run_page_counts(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed pages into the counts table until caught up; returns the table."""
    table = counts_table(spark, f"{state_dir}/counts")
    reader = spark.readStream.schema(RESULT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = page_outcome_counts(reader.parquet(source_dir))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch: table.upsert(batch))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()
