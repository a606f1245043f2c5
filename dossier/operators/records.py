"""Grid rows to typed report records, and the per-column jobs behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions.dates import as_date, parsed_publish_date
from dossier.functions.keys import object_key
from dossier.functions.text import digits_to_int, is_blank, safe_title, strip_ws
from dossier.functions.urls import absolute_url, query_param_id
from dossier.schemas import PROJECTED_COLUMNS

TEXT_CELLS = ("contributor", "analyst", "date_text", "company_text", "headline", "report_type", "pages_text")


def clean_cells(listing: DataFrame) -> DataFrame:
    """Every text cell stripped of leading and trailing Unicode white space."""
    return listing.select(
        "page_id", "row_idx", *[strip_ws(c).alias(c) for c in TEXT_CELLS]
    )


def url_ids(listing: DataFrame) -> DataFrame:
    """companyId of the company link and versionId of the document link."""
    return listing.select(
        "page_id", "row_idx", "company_href", "doc_href",
        query_param_id("company_href", "companyId").alias("company_id"),
        query_param_id("doc_href", "versionId").alias("version_id"),
    )


def publish_dates(listing: DataFrame, as_of: dt.date) -> DataFrame:
    """Publication date of each row, falling back to ``as_of`` (flagged)."""
    parsed = parsed_publish_date("date_text")
    return listing.select(
        "page_id", "row_idx", "date_text",
        F.coalesce(parsed, as_date(as_of)).alias("date_published"),
        parsed.isNull().alias("date_defaulted"),
    )


def absolute_urls(listing: DataFrame, base_url: str) -> DataFrame:
    """Full company and document links; document links get a trailing '#'."""
    return listing.select(
        "page_id", "row_idx",
        absolute_url(base_url, "company_href").alias("company_url"),
        absolute_url(base_url, "doc_href", "#").alias("doc_url"),
    )


def safe_titles(catalog: DataFrame) -> DataFrame:
    """Headlines usable as file names."""
    return catalog.select("version_id", "headline", safe_title("headline").alias("safe_title"))


def typed_rows(listing: DataFrame, as_of: dt.date) -> DataFrame:
    """Grid rows typed as report records, keeping capture columns and raw links.

    Text cells are stripped; the date falls back to ``as_of``; a blank
    company cell means "no single company" (-1); pages must be ASCII digits.
    """
    parsed = parsed_publish_date("date_text")
    blank_company = is_blank("company_text")
    company_id = F.when(blank_company, F.lit(-1).cast("bigint")).otherwise(
        query_param_id("company_href", "companyId")
    )
    version_id = query_param_id("doc_href", "versionId")
    return listing.select(
        "page_id", "run_id", "page_no", "row_idx", "captured_at", "country",
        strip_ws("contributor").alias("contributor"),
        strip_ws("analyst").alias("analyst"),
        F.coalesce(parsed, as_date(as_of)).alias("date_published"),
        parsed.isNull().alias("date_defaulted"),
        blank_company.alias("company_blank"),
        company_id.alias("company_id"),
        strip_ws("headline").alias("headline"),
        strip_ws("report_type").alias("report_type"),
        digits_to_int(strip_ws("pages_text")).alias("pages"),
        version_id.alias("version_id"),
        "doc_href",
    ).withColumn("object_key", object_key("country", "company_id", "version_id"))


def report_project(listing: DataFrame, as_of: dt.date) -> DataFrame:
    """The typed report record of every grid row (repeats kept)."""
    return typed_rows(listing, as_of).select(*PROJECTED_COLUMNS)


def object_keys(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the object key in place of the download link."""
    return catalog.select(
        "version_id", "contributor", "analyst", "date_published", "company_id", "country",
        "headline", "report_type", "pages",
        object_key("country", "company_id", "version_id").alias("object_key"),
    )


def company_reports(
    listing: DataFrame,
    company_text: str,
    company_id: int,
    country: str,
    as_of: dt.date,
    blocked_contributors=(),
    positions: DataFrame | None = None,
) -> DataFrame:
    """All records of one company search, with the caller's company id and country.

    Only blocked brokers are dropped; no format, page-count or universe
    filter applies.  ``positions`` (page_id, row_idx) restricts the rows.
    """
    rows = listing.filter((F.col("country") == country) & (strip_ws("company_text") == company_text))
    if positions is not None:
        rows = rows.join(positions.select("page_id", "row_idx").distinct(), ["page_id", "row_idx"], "left_semi")
    typed = typed_rows(rows, as_of)
    if blocked_contributors:
        typed = typed.filter(
            F.coalesce(~F.col("contributor").isin(list(blocked_contributors)), F.lit(True))
        )
    return typed.select(
        "page_id", "row_idx", F.lit(country).alias("country"), "contributor", "analyst",
        "date_published", F.lit(company_id).cast("bigint").alias("company_id"), "headline",
        "report_type", "pages", "version_id",
        object_key(F.lit(country), F.lit(company_id).cast("bigint"), "version_id").alias("object_key"),
    )
