"""File bundled documents under their keys without replacing stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.keys import base_name, object_key
from dossier.plans.load import _materialize
from dossier.sources.archives import MAX_MEMBER_BYTES, archive_expand, unreadable_bundles
from dossier.sources.store import ObjectStore


def archive_ingest(
    spark: SparkSession,
    bundles: DataFrame,
    catalog: DataFrame,
    payloads: DataFrame,
    store: ObjectStore,
    work_dir: str,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """One row per (country, version_id) of a catalog report found as ``<id>.pdf`` in a bundle.

    status is ``stored`` when the member's bytes were written at the key, and
    ``kept_existing`` when a landed file ``<id>.pdf`` or an object at the
    key exists, which is never replaced.  Reports without a stored document
    are in the table ``not_stored`` of ``work_dir`` instead, with a reason:
    the member is ``too_large`` or ``damaged``, or its write was refused
    (``not_stored``).  A readable member is preferred over others.  Bundles
    that cannot be opened are in the table ``unreadable`` of ``work_dir``.
    """
    unreadable_bundles(bundles).write.parquet(f"{work_dir}/unreadable")
    members = (
        archive_expand(bundles, max_member_bytes)
        .filter(F.col("name").rlike(r"^(0|[1-9][0-9]*)\.pdf\z"))
        .withColumn("version_id", F.regexp_extract("name", r"^([0-9]+)\.pdf$", 1).try_cast("bigint"))
        .filter(F.col("version_id").isNotNull())
    )
    unreadable = F.when(F.col("content").isNull(), F.when(F.col("length") > max_member_bytes, "too_large").otherwise("damaged"))
    one_member = members.withColumn("reason", unreadable).groupBy("version_id").agg(
        F.min(F.struct(F.col("reason").isNotNull().alias("_last"), "bundle_path", "member_path", "reason")).alias("_m")
    ).select("version_id", "_m.bundle_path", "_m.member_path", "_m.reason")
    reports = (
        catalog.filter(F.col("version_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "version_id")
        .agg(F.min("company_id").alias("company_id"))
    )
    landed = (
        payloads.select(base_name("path").alias("name"))
        .filter(F.col("name").rlike(r"^(0|[1-9][0-9]*)\.pdf\z"))
        .select(F.regexp_extract("name", r"^([0-9]+)\.pdf$", 1).try_cast("bigint").alias("version_id"))
        .dropna()
        .distinct()
        .withColumn("_landed", F.lit(True))
    )
    matched = (
        reports.join(one_member, "version_id")
        .join(landed, "version_id", "left")
        .withColumn("object_key", object_key("country", "company_id", "version_id"))
    )
    matched = _materialize(matched, f"{work_dir}/matched")
    to_store = matched.filter(F.col("_landed").isNull() & F.col("reason").isNull()).join(
        members.filter(F.col("content").isNotNull()).select("version_id", "bundle_path", "member_path", "content"),
        ["version_id", "bundle_path", "member_path"],
    )
    puts = _materialize(store.put(to_store.select("object_key", "content"), if_absent=True), f"{work_dir}/puts")
    # A bundle can hold a path twice: the second copy is kept out by the first.
    written = puts.groupBy("object_key").agg(
        F.max(F.col("status") == "written").alias("_written"), F.max(F.col("status") == "kept").alias("_kept")
    )
    outcome = matched.join(written, "object_key", "left").withColumn(
        "status", F.when(F.col("_written"), "stored").when(F.col("_landed") | F.col("_kept"), "kept_existing")
    )
    report = ["country", "version_id", "company_id", "object_key"]
    outcome.filter(F.col("status").isNull()).select(
        *report, "bundle_path", "member_path", F.coalesce("reason", F.lit("not_stored")).alias("reason")
    ).write.parquet(f"{work_dir}/not_stored")
    return outcome.filter(F.col("status").isNotNull()).select(*report, "status")
