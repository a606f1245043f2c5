"""What was already loaded when a row was captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.functions.urls import query_param_id

KEY = ["country", "version_id"]
# Length of the time ranges that one window sorts.
RANGE_SECONDS = 7 * 86_400


def new_when_captured(listing: DataFrame, reports: DataFrame) -> DataFrame:
    """Each captured row with the copy of its report that was loaded last before the capture, if any.

    An as-of join without an inequality join: captures and copies are sorted
    together within one key and one week, and each week starts from the last
    copy of the weeks before.  So no window spans a key's whole history, and
    a report listed very often is divided over many tasks.
    """
    rows = (
        listing.dropDuplicates(["page_id", "row_idx"])
        .withColumn("version_id", query_param_id("doc_href", "versionId"))
        .filter(F.col("version_id").isNotNull())
        .select(*KEY, F.col("captured_at").alias("_at"), "page_id", "row_idx")
    )
    copy = F.struct("loaded_at", "headline").alias("_copy")
    copies = reports.dropna(subset=[*KEY, "loaded_at"]).groupBy(*KEY, "loaded_at").agg(F.max("headline").alias("headline"))
    copies = copies.join(rows.select(*KEY).distinct(), KEY, "left_semi").select(*KEY, F.col("loaded_at").alias("_at"), copy)
    events = rows.unionByName(copies, allowMissingColumns=True).withColumns({
        "_range": F.floor(F.unix_seconds("_at") / RANGE_SECONDS), "_micros": F.unix_micros("_at"),
    })
    earlier = Window.partitionBy(*KEY, "_range").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy(*KEY, "_range").agg(F.max("_copy").alias("_last")).select(
        *KEY, "_range", F.max("_last").over(ranges).alias("_before")
    )
    found = events.withColumn("_copy", F.max("_copy").over(earlier)).filter(F.col("page_id").isNotNull())
    held = F.coalesce("_copy", "_before")
    return found.join(before, [*KEY, "_range"]).withColumn("_held", held).select(
        "page_id", "row_idx", *KEY, F.col("_at").alias("captured_at"), F.col("_held").isNull().alias("is_new"),
        F.col("_held.loaded_at").alias("loaded_at"), F.col("_held.headline").alias("held_headline"),
    )
