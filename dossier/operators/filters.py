"""Row filters over grid rows, records, the catalog and the company master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.config import DEFAULT_PDF_MARKER, DEFAULT_PLACEHOLDER_TICKER
from dossier.functions.dates import as_date
from dossier.functions.joins import not_in
from dossier.functions.text import digits_to_int, is_blank, strip_ws


def in_window(date_col, as_of: dt.date, lookback_days: int):
    """``date_col`` within [as_of - lookback_days, as_of], both ends inclusive."""
    return F.col(date_col).between(F.date_sub(as_date(as_of), lookback_days), as_date(as_of))


def date_window(records: DataFrame, as_of: dt.date, lookback_days: int = 2) -> DataFrame:
    """Records published within the lookback window ending at ``as_of``."""
    return records.filter(in_window("date_published", as_of, lookback_days))


def search_scope(listing: DataFrame, countries, company_text: str | None = None) -> DataFrame:
    """Grid rows of the given countries and, optionally, one company's text."""
    cond = F.col("country").isin(list(countries))
    if company_text is not None:
        cond = cond & (strip_ws("company_text") == company_text)
    return listing.filter(cond)


def not_blocked(contributor_col, blocked) -> "F.Column":
    """True unless the stripped contributor is blocked; null contributors pass."""
    return F.coalesce(not_in(strip_ws(contributor_col), blocked), F.lit(True))


def exclude_contributors(listing: DataFrame, blocked) -> DataFrame:
    """Grid rows whose stripped contributor is not blocked (null kept)."""
    return listing.filter(not_blocked("contributor", blocked))


def pdf_links_only(listing: DataFrame, marker: str = DEFAULT_PDF_MARKER) -> DataFrame:
    """Grid rows whose document link contains the PDF marker."""
    return listing.filter(F.col("doc_href").contains(marker))


def valid_page_count(listing: DataFrame) -> DataFrame:
    """Grid rows whose stripped page count is ASCII digits worth at least 1, plus ``pages``."""
    return listing.withColumn("pages", digits_to_int(strip_ws("pages_text"))).filter(F.col("pages") >= 1)


def non_company_rows(listing: DataFrame, blocked=(), non_specific: bool = True) -> DataFrame:
    """Positions of unblocked rows that name no single company (blank company cell)."""
    rows = listing.filter(not_blocked("contributor", blocked))
    if non_specific:
        rows = rows.filter(is_blank("company_text"))
    return rows.select("page_id", "row_idx").distinct()


def backfill_eligible(
    catalog: DataFrame, start_date: dt.date, excluded_contributors=(), excluded_version_ids=()
) -> DataFrame:
    """Catalog rows allowed into the backfill.

    Null contributor, version id or date never pass; an empty exclusion
    set excludes nothing else.
    """
    return catalog.filter(
        F.col("contributor").isNotNull()
        & F.col("version_id").isNotNull()
        & F.col("date_published").isNotNull()
        & not_in(F.col("contributor"), excluded_contributors)
        & not_in(F.col("version_id"), [int(v) for v in excluded_version_ids])
        & (F.col("date_published") >= as_date(start_date))
    )


def active_companies(company_info: DataFrame, placeholder: str = DEFAULT_PLACEHOLDER_TICKER) -> DataFrame:
    """Priced, non-financial companies without a placeholder ticker.

    In the pattern '_' matches one character and '%' any run (SQL LIKE).
    """
    return company_info.filter(
        (F.col("price_active") == F.lit(True))
        & (F.col("company_type") == "nonfin")
        & F.col("ticker").isNotNull()
        & ~F.col("ticker").like(placeholder)
    )


def companies_in_countries(company_info: DataFrame, countries) -> DataFrame:
    """Companies whose listing country is one of ``countries`` exactly."""
    return company_info.filter(F.col("listing_country").isin(list(countries)))


def company_project(company_info: DataFrame) -> DataFrame:
    """Four company columns, listing country named ``country``."""
    return company_info.select("company_key", "bbg_code", "isin", F.col("listing_country").alias("country"))
