"""Activity over captures, the catalog and the target: sightings, lags, counts, rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.functions.dates import as_date, utc_date
from dossier.functions.text import strip_ws
from dossier.functions.urls import query_param

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def report_sightings(typed: DataFrame) -> DataFrame:
    """One row per (country, version_id): first and last capture, sightings and runs.

    Date, headline and the defaulted flag come from the earliest sighting
    by (captured_at, page_no, row_idx).  Everything is one grouped
    aggregation with map-side partial aggregation.
    """
    earliest = F.min(
        F.struct("captured_at", "page_no", "row_idx", "date_published", "headline", "date_defaulted")
    )
    return (
        typed.filter(F.col("version_id").isNotNull())
        .groupBy("country", "version_id")
        .agg(
            earliest.alias("_e"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count(F.lit(1)).alias("sightings"),
            F.count_distinct("run_id").alias("runs"),
        )
        .select(
            "country", "version_id",
            F.col("_e.date_published").alias("date_published"),
            F.col("_e.headline").alias("headline"),
            "first_seen", "last_seen", "sightings", "runs",
            F.col("_e.date_defaulted").alias("date_defaulted"),
        )
    )


def capture_lags(sightings: DataFrame) -> DataFrame:
    """Sightings with a parsed date, plus ``lag_days`` from publication to first capture (UTC)."""
    return sightings.filter(~F.col("date_defaulted")).withColumn(
        "lag_days", F.datediff(utc_date("first_seen"), F.col("date_published"))
    )


def late_reports(sightings: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Reports first captured more than ``lookback_days`` after publication."""
    return capture_lags(sightings).filter(F.col("lag_days") > lookback_days).select(
        "country", "version_id", "date_published", "first_seen", F.col("lag_days").cast("int")
    )


def capture_lag_quantiles(sightings: DataFrame) -> DataFrame:
    """Per country: exact count, min and max lag, approximate median and 95th percentile."""
    lag = F.col("lag_days")
    return capture_lags(sightings).groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(lag, 0.5, QUANTILE_ACCURACY).cast("int").alias("p50"),
        F.percentile_approx(lag, 0.95, QUANTILE_ACCURACY).cast("int").alias("p95"),
        F.min(lag).cast("int").alias("min_lag"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def contributor_activity(catalog: DataFrame) -> DataFrame:
    """Distinct reports and companies per broker, country and publication month."""
    return (
        catalog.filter(
            F.col("contributor").isNotNull() & F.col("country").isNotNull()
            & F.col("version_id").isNotNull() & F.col("date_published").isNotNull()
        )
        .select(
            strip_ws("contributor").alias("contributor"), "country",
            F.trunc("date_published", "month").alias("month"), "version_id", "company_id",
        )
        .groupBy("contributor", "country", "month")
        .agg(
            F.count_distinct("version_id").alias("reports"),
            F.count_distinct(F.when(F.col("company_id") != -1, F.col("company_id"))).alias("companies"),
        )
    )


def approx_distinct_companies(catalog: DataFrame) -> DataFrame:
    """Sketch-estimated distinct companies and exact report count per country and month."""
    return (
        catalog.filter(
            F.col("country").isNotNull() & F.col("date_published").isNotNull()
            & F.col("company_id").isNotNull() & (F.col("company_id") != -1)
        )
        .groupBy("country", F.trunc("date_published", "month").alias("month"))
        .agg(
            F.approx_count_distinct("company_id", DISTINCT_RSD).cast("bigint").alias("companies"),
            F.count(F.lit(1)).alias("reports"),
        )
    )


def daily_report_counts(catalog: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Gap-free daily series per catalog country with a running total.

    The calendar is generated per country with ``sequence`` (no join of
    all pairs); counts are pre-aggregated before the join.
    """
    countries = catalog.select("country").dropna().distinct()
    calendar = countries.select(
        "country", F.explode(F.sequence(as_date(date_from), as_date(date_to))).alias("day")
    )
    counts = (
        catalog.filter(
            F.col("country").isNotNull() & F.col("version_id").isNotNull()
            & F.col("date_published").between(as_date(date_from), as_date(date_to))
        )
        .groupBy("country", F.col("date_published").alias("day"))
        .agg(F.count_distinct("version_id").alias("reports"))
    )
    running = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(counts, ["country", "day"], "left")
        .withColumn("reports", F.coalesce("reports", F.lit(0)).cast("bigint"))
        .withColumn("running_total", F.sum("reports").over(running).cast("bigint"))
        .select("country", "day", "reports", "running_total")
    )


def top_contributors(reports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` brokers with most distinct loaded reports per country (ties: name ascending)."""
    counted = (
        reports.filter(F.col("contributor").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "contributor")
        .agg(F.count_distinct("version_id").alias("reports"))
    )
    order = Window.partitionBy("country").orderBy(F.col("reports").desc(), F.col("contributor").asc())
    return (
        counted.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("country", "rank", "contributor", "reports")
    )


def ingest_funnel(evaluated: DataFrame) -> DataFrame:
    """Rows per country, capture day and outcome of a load ('accepted' or the first failed rule)."""
    return evaluated.groupBy(
        "country", utc_date("captured_at").alias("day"), F.coalesce("reason", F.lit("accepted")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("rows"))


def payload_landing_lag(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Days from publication to the first landed file of each report, per country and broker.

    ``files`` is ``operators.payloads.report_files`` (metadata only).  Each
    catalog key counts once; reports without a landed file are left out.
    """
    first_landed = files.groupBy("version_id").agg(F.min("modificationTime").alias("first_landed"))
    reports = (
        catalog.filter(
            F.col("contributor").isNotNull() & F.col("country").isNotNull()
            & F.col("version_id").isNotNull() & F.col("date_published").isNotNull()
        )
        .groupBy("country", "contributor", "version_id")
        .agg(F.min("date_published").alias("date_published"))
    )
    lag = F.datediff(utc_date("first_landed"), F.col("date_published"))
    return (
        reports.join(first_landed, "version_id")
        .groupBy("country", "contributor")
        .agg(
            F.count(F.lit(1)).alias("landed_reports"),
            F.min(lag).cast("int").alias("min_lag_days"),
            F.round(F.avg(lag), 2).alias("avg_lag_days"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def broker_format_mix(listing: DataFrame) -> DataFrame:
    """Per broker, listed document links by format type and their share of the broker's links.

    Exact repeated grid rows count once; the format is the link's first
    non-blank ``formatType`` value ('none' without one).  Broker totals are
    a grouped count joined back, so a broker with most of the rows is
    combined map-side.
    """
    links = (
        listing.dropDuplicates(["page_id", "row_idx"])
        .select(strip_ws("contributor").alias("contributor"),
                F.coalesce(query_param("doc_href", "formatType"), F.lit("none")).alias("format"))
        .filter(F.col("contributor").isNotNull())
    )
    per_format = links.groupBy("contributor", "format").agg(F.count(F.lit(1)).alias("links"))
    totals = per_format.groupBy("contributor").agg(F.sum("links").alias("_total"))
    return per_format.join(totals, "contributor").select(
        "contributor", "format", "links", F.round(F.col("links") * F.lit(100.0) / F.col("_total"), 2).alias("share_pct")
    )
