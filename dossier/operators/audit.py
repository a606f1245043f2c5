"""Audit of stored documents against the landed files they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.operators.payloads import report_files


def landed_pdfs(payloads: DataFrame) -> DataFrame:
    """Per version id, the landed PDF a load would store (latest, then greatest path) and its SHA-256."""
    chosen = (
        report_files(payloads).filter(F.col("extension") == "pdf")
        .groupBy("version_id").agg(F.max(F.struct("modificationTime", "path")).alias("_f"))
        .select("version_id", F.col("_f.path").alias("landed_path"))
    )
    digests = payloads.select(F.col("path").alias("landed_path"), F.sha2("content", 256).alias("landed_sha256"))
    return chosen.join(digests, "landed_path")


def stored_document_audit(reports: DataFrame, payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Every loaded report key with the state of its document.

    ``stored`` is (object_key, content) of the object store.  status is
    ``ok`` (stored bytes equal the landed PDF), ``bytes_differ``,
    ``not_stored`` (a landed PDF exists but nothing is stored),
    ``stored_without_landed_file`` or ``missing`` (neither).  Bytes are
    hashed where they are read, so only digests are shuffled.
    """
    keys = reports.select("country", "version_id", "object_key").dropna().distinct()
    in_store = stored.select("object_key", F.sha2("content", 256).alias("stored_sha256"))
    joined = keys.join(landed_pdfs(payloads), "version_id", "left").join(in_store, "object_key", "left")
    status = (
        F.when(F.col("stored_sha256").isNotNull() & F.col("landed_sha256").isNotNull(),
               F.when(F.col("stored_sha256") == F.col("landed_sha256"), "ok").otherwise("bytes_differ"))
        .when(F.col("landed_sha256").isNotNull(), "not_stored")
        .when(F.col("stored_sha256").isNotNull(), "stored_without_landed_file")
        .otherwise("missing")
    )
    return joined.select(
        "country", "version_id", "object_key", "landed_path", "landed_sha256", "stored_sha256", status.alias("status")
    )
