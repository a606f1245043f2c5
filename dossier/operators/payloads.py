"""Landed document files: names, routes, and the file chosen for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.config import PAYLOAD_EXTENSIONS
from dossier.functions.keys import base_name, extension, numeric_id, stem

OFFICE = ("docx", "xlsx")
HTML = ("html", "htm")


def payload_names(payloads: DataFrame) -> DataFrame:
    """Base name, stem, extension and version id of each landed file, and its target name."""
    name = base_name("path")
    return payloads.select(
        "path", name.alias("name")
    ).select(
        "path", "name", stem("name").alias("stem"), extension("name").alias("extension")
    ).withColumn("version_id", numeric_id("stem")).withColumn(
        "target_name", F.when(F.col("version_id").isNotNull(), F.concat(F.col("version_id").cast("string"), F.lit(".pdf")))
    )


def payload_scan(payloads: DataFrame, allowed=PAYLOAD_EXTENSIONS) -> DataFrame:
    """Landed files whose extension is allowed (case-sensitive), with id and bytes."""
    name = base_name("path")
    return (
        payloads.select("path", "modificationTime", "length", "content", name.alias("name"))
        .withColumn("stem", stem("name"))
        .withColumn("extension", extension("name"))
        .filter(F.col("extension").isin(list(allowed)))
        .withColumn("version_id", numeric_id("stem"))
        .select("path", "name", "stem", "extension", "version_id", "modificationTime", "length", "content")
    )


def report_files(payloads: DataFrame) -> DataFrame:
    """Metadata of files named ``<version_id>.<ext>`` with a known extension (no bytes)."""
    return (
        payload_scan(payloads.select("path", "modificationTime", "length", F.lit(None).cast("binary").alias("content")))
        .filter(F.col("stem") == F.col("version_id").cast("string"))
        .withColumn(
            "kind",
            F.when(F.col("extension") == "pdf", 1).when(F.col("extension").isin(*OFFICE), 2).otherwise(3),
        )
        .drop("content")
    )


def status_by_kind():
    """File kind to route: 1 PDF is ready, 2 office needs conversion, 3 HTML is rejected."""
    kind = F.col("_kind")
    return F.when(kind == 1, "ready").when(kind == 2, "needs_conversion").when(kind == 3, "rejected")


def file_choice(payloads: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per version id: status and the chosen file.

    The best kind wins (PDF, then office, then HTML), then the latest
    modification time, then the greatest path.  One small row per id.  Only
    the version ids of ``wanted`` are looked at, if given.
    """
    files = report_files(payloads)
    if wanted is not None:
        files = files.join(wanted.select("version_id").dropna().distinct(), "version_id", "left_semi")
    best = F.max(F.struct((-F.col("kind")).alias("rank"), "modificationTime", "path", "length"))
    return (
        files.groupBy("version_id")
        .agg(best.alias("_b"))
        .select(
            "version_id",
            (-F.col("_b.rank")).alias("_kind"),
            F.col("_b.path").alias("path"),
            F.col("_b.length").alias("length"),
        )
        .withColumn("status", status_by_kind())
        .drop("_kind")
    )


def payload_route(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Route of every catalog version id: ready, needs_conversion, rejected or missing."""
    ids = catalog.select("version_id").dropna().distinct()
    return ids.join(file_choice(payloads).select("version_id", "status"), "version_id", "left").select(
        "version_id", F.coalesce("status", F.lit("missing")).alias("route")
    )


def attach_payloads(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each catalog (country, version_id) with its chosen file, or status ``missing``."""
    keys = catalog.select("country", "version_id").filter(F.col("version_id").isNotNull()).distinct()
    return keys.join(file_choice(payloads), "version_id", "left").select(
        "country", "version_id", F.coalesce("status", F.lit("missing")).alias("status"), "path", "length"
    )


def drop_html_reports(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Catalog rows whose version id never landed as an HTML page (a PDF does not save it)."""
    html_ids = report_files(payloads).filter(F.col("extension").isin(*HTML)).select("version_id").distinct()
    return catalog.join(html_ids, "version_id", "left_anti").select(*catalog.columns)


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Contents held by two or more landed files; bytes are hashed in the scan stage."""
    return (
        payloads.select(F.sha2("content", 256).alias("sha256"), "length", "path")
        .groupBy("sha256")
        .agg(F.count(F.lit(1)).alias("files"), F.max("length").alias("length"), F.min("path").alias("first_path"))
        .filter(F.col("files") >= 2)
        .select("sha256", "files", "length", "first_path")
    )
