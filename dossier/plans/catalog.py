"""Fold captured search results into the report catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.config import LoadParams
from dossier.functions.dates import utc_date
from dossier.operators.reconcile import REPORT_KEY
from dossier.operators.records import typed_rows
from dossier.plans.load import _materialize, split_pages
from dossier.schemas import CATALOG_COLUMNS, REPORT_CATALOG
from dossier.sources.keyed_table import KeyedTable


def catalog_table(spark: SparkSession, path: str, id_range: int = 10_000_000) -> KeyedTable:
    """The report catalog, divided like the target table; a key may have several rows."""
    return KeyedTable(
        spark, path, REPORT_CATALOG, keys=("country", "version_id"), partition_by=("country",),
        bucket_of="version_id", bucket_mode="range", bucket_width=id_range,
    )


def catalog_refresh(
    spark: SparkSession, listing: DataFrame, pages: DataFrame, catalog: KeyedTable, params: LoadParams, work_dir: str
) -> DataFrame:
    """Replace the catalog's rows of every captured report by its best captured row; returns the catalog.

    Captured rows are grid rows and the rows of readable pages in the right
    scope.  Per report, a row whose date could be read comes before one whose
    date could not; then the latest capture counts, and a page before a grid
    row.  Reports that were not captured keep their rows.  A second refresh
    with the same captures changes nothing.

    Rows without a version or company id are written to ``rejected`` in
    ``work_dir``, and unusable pages to ``set_aside``, each with a reason.
    """
    from_pages, _ = split_pages(spark, pages, params, work_dir)
    sources = [typed_rows(rows, params.as_of).withColumn("_from_page", F.lit(number)) for number, rows in enumerate([listing, from_pages])]
    captured = sources[0].unionByName(sources[1]).withColumn(
        "date_published", F.when(F.col("date_defaulted"), utc_date("captured_at")).otherwise(F.col("date_published"))
    )
    reason = F.when(F.col("version_id").isNull(), "no_version_id").when(F.col("company_id").isNull(), "no_company_id")
    captured = captured.withColumn("reason", reason)
    captured.filter(F.col("reason").isNotNull()).select(
        "page_id", "row_idx", "captured_at", *CATALOG_COLUMNS, "reason"
    ).write.parquet(f"{work_dir}/rejected")

    values = [name for name in CATALOG_COLUMNS if name not in REPORT_KEY]
    best = F.max(F.struct(
        (~F.col("date_defaulted")).alias("dated"), "captured_at", "page_no", "row_idx", "page_id", "_from_page", *values
    ))
    chosen = captured.filter(F.col("reason").isNull()).groupBy(*REPORT_KEY).agg(best.alias("_best")).select(
        *REPORT_KEY, *[f"_best.{name}" for name in values]
    )
    catalog.upsert(_materialize(chosen, f"{work_dir}/captured"), batch_is_stable=True)
    return catalog.read()
