"""The first load of an empty target, from everything captured, catalogued and landed so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.config import BackfillParams
from dossier.functions.keys import numeric_id, object_key, stem
from dossier.operators.payloads import file_choice
from dossier.operators.reconcile import REPORT_KEY, first_accepted, missing_reports
from dossier.plans.load import _materialize
from dossier.schemas import REPORT_COLUMNS, REPORTS
from dossier.sources.archives import archive_expand
from dossier.sources.keyed_table import KeyedTable
from dossier.sources.store import ObjectStore

# Of a report's catalog rows, the greatest by these is loaded.
CATALOG_ORDER = ["date_published", "headline", "contributor", "analyst", "company_id", "report_type", "pages"]


def initial_load(
    spark: SparkSession,
    rows: DataFrame,
    catalog: DataFrame,
    company_map: DataFrame,
    company_info: DataFrame,
    payloads: DataFrame,
    bundles: DataFrame,
    target: KeyedTable,
    store: ObjectStore,
    params: BackfillParams,
    work_dir: str,
    loaded_at: dt.datetime,
    blocked_contributors=(),
) -> DataFrame:
    """Store every known report that has a PDF and write the target anew; returns its rows and their ``document``.

    ``rows`` are typed grid rows with a ``source`` number.  Reports that a
    daily load would have accepted come from their earliest row, all others
    from the catalog by the backfill's rules.  A PDF that landed by itself is
    preferred over one in a bundle.  Reports without a stored PDF are written
    to ``not_loaded`` in ``work_dir`` with a reason.  A second run gives the
    same target.
    """
    captured = first_accepted(rows, company_map, company_info, blocked_contributors).select(*REPORT_COLUMNS)
    captured = _materialize(captured, f"{work_dir}/captured")
    none = spark.createDataFrame([], REPORTS)
    known = missing_reports(
        catalog, none, company_map, company_info, params.start_date, params.excluded_contributors, params.excluded_version_ids
    ).join(captured, REPORT_KEY, "left_anti")
    best = known.groupBy(*REPORT_KEY).agg(F.max(F.struct(*CATALOG_ORDER)).alias("_best")).select(*REPORT_KEY, "_best.*")
    best = best.withColumn("object_key", object_key("country", "company_id", "version_id"))
    wanted = captured.unionByName(best)

    landed = file_choice(payloads, wanted).filter("status = 'ready'").select("version_id", "path")
    members = archive_expand(bundles).filter(F.col("content").isNotNull() & F.col("name").endswith(".pdf")).withColumn(
        "version_id", numeric_id(stem("name"))
    ).filter(F.col("name") == F.concat(F.col("version_id").cast("string"), F.lit(".pdf")))
    # Bundled documents are written out once, since bundles are slow to read.
    members = _materialize(members.select("version_id", "bundle_path", "member_path", "content"), f"{work_dir}/members")
    bundled = members.groupBy("version_id").agg(F.min(F.struct("bundle_path", "member_path")).alias("member"))
    document = F.when(F.col("path").isNotNull(), "landed").when(F.col("member").isNotNull(), "bundled")
    found = wanted.join(landed, "version_id", "left").join(bundled, "version_id", "left").withColumn("document", document)
    found = _materialize(found, f"{work_dir}/found")

    from_files = found.filter("document = 'landed'").select("object_key", "path").join(payloads.select("path", "content"), "path")
    from_bundles = found.filter("document = 'bundled'").select("object_key", "version_id", "member.*").join(
        members, ["version_id", "bundle_path", "member_path"]
    ).dropDuplicates(["object_key"])
    docs = from_files.select("object_key", "content").union(from_bundles.select("object_key", "content"))
    puts = _materialize(store.put(docs), f"{work_dir}/puts")
    written = puts.filter("status = 'written'").select("object_key").distinct()
    stored = _materialize(found.join(written, "object_key", "left_semi").select(*REPORT_COLUMNS, "document"), f"{work_dir}/stored")

    reason = F.when(F.col("document").isNull(), "no_pdf").otherwise("not_stored")
    found.join(written, "object_key", "left_anti").select(*REPORT_COLUMNS, reason.alias("reason")).write.parquet(f"{work_dir}/not_loaded")
    target.create(stored.withColumn("loaded_at", F.lit(loaded_at)), replace=True)
    return stored
