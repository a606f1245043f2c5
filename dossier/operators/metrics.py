"""Run figures: reports stored per country, shares, totals, quota and duration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MISSING_BUCKET = "missing"


def stored_in_interval(reports: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Each (country, version_id) loaded in [start, end), with its first load time there."""
    return (
        reports.filter((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        .groupBy("country", "version_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )


def counts_by_country(
    spark: SparkSession, stored: DataFrame, countries, backfill_start: dt.datetime | None = None
) -> DataFrame:
    """One row per requested country (zeros included) plus ``missing`` for all other stored reports."""
    countries = list(countries)
    daily = F.col("country").isin(countries)
    if backfill_start is not None:
        daily &= F.col("loaded_at") < F.lit(backfill_start)
    bucket = F.when(daily, F.col("country")).otherwise(F.lit(MISSING_BUCKET))
    counted = stored.groupBy(bucket.alias("country")).agg(F.count(F.lit(1)).alias("n"))
    wanted = spark.createDataFrame([(c,) for c in countries + [MISSING_BUCKET]], "country string")
    return wanted.join(counted, "country", "left").select(
        "country", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def country_counts(spark: SparkSession, reports: DataFrame, countries, start, end, backfill_start=None) -> DataFrame:
    """Reports that a run's daily load stored per requested country, plus the backfill's as ``missing``.

    The daily load stores only requested countries and ends at
    ``backfill_start``; whatever was first stored later, or for another
    country, came from the backfill.
    """
    return counts_by_country(spark, stored_in_interval(reports, start, end), countries, backfill_start)


def with_share(counts: DataFrame) -> DataFrame:
    """Adds ``total`` and ``share_pct`` = round(100 n / total, 2), null for a zero total.

    The total is a window sum over all rows; there is one row per requested
    country, so the single window partition stays tiny.
    """
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy())).withColumn(
        "share_pct",
        F.when(F.col("total") > 0, F.round(F.col("n") * F.lit(100.0) / F.col("total"), 2)),
    ).withColumn("total", F.col("total").cast("bigint"))


def country_share(spark, reports, countries, start, end, backfill_start=None) -> DataFrame:
    """Each country's share of the reports stored in a run."""
    return with_share(country_counts(spark, reports, countries, start, end, backfill_start)).select("country", "n", "share_pct")


def run_report(spark, reports, countries, start, end) -> DataFrame:
    """Figures for the run notification: per-country counts, shares, total, status and elapsed time."""
    elapsed = F.lit((end - start).total_seconds())
    return with_share(country_counts(spark, reports, countries, start, end)).select(
        "country", "n", "total", "share_pct", F.lit("completed").alias("status"), *elapsed_columns(elapsed)
    )


def elapsed_columns(seconds_col) -> list:
    """Elapsed time rounded half up to whole seconds before splitting into minutes and seconds."""
    whole = F.floor(seconds_col + F.lit(0.5)).cast("bigint")
    return [
        whole.alias("elapsed_seconds"),
        F.floor(whole / 60).cast("bigint").alias("minutes"),
        F.pmod(whole, F.lit(60)).cast("bigint").alias("seconds"),
    ]


def run_summary(reports: DataFrame, start: dt.datetime, end: dt.datetime, status: str = "completed") -> DataFrame:
    """One row: total stored in [start, end), elapsed time and status."""
    elapsed = (end - start).total_seconds()
    return stored_in_interval(reports, start, end).agg(F.count(F.lit(1)).alias("total")).select(
        F.col("total").cast("bigint").alias("total"), *elapsed_columns(F.lit(elapsed)), F.lit(status).alias("status")
    )


def backfill_quota(reports: DataFrame, quota: int, start, end) -> DataFrame:
    """Rows stored in the run and the backfill downloads left: max(0, quota - stored)."""
    return stored_in_interval(reports, start, end).agg(F.count(F.lit(1)).alias("stored")).select(
        F.col("stored").cast("bigint").alias("stored"),
        F.greatest(F.lit(0), F.lit(quota) - F.col("stored")).cast("bigint").alias("remaining"),
    )
