"""The company universe: coverage by country, active mapped companies, watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.config import DEFAULT_PLACEHOLDER_TICKER
from dossier.functions.joins import flag_matches
from dossier.operators.filters import active_companies

NO_COMPANY = -1


def coverage_pairs(company_map: DataFrame, company_info: DataFrame) -> DataFrame:
    """Distinct (company_id, country) pairs: a mapped id whose company lists in that country.

    Both inputs are dimension scans; the planner picks the join from their
    file sizes, and the result is size-checked where it is used.
    """
    info = company_info.select("company_key", F.col("listing_country").alias("country")).dropna()
    return (
        company_map.select("company_key", "company_id").dropna()
        .join(info, "company_key")
        .select("company_id", "country")
        .distinct()
    )


def with_coverage(records: DataFrame, company_map: DataFrame, company_info: DataFrame) -> DataFrame:
    """Records plus ``covered``: the company is mapped and listed in the row's country.

    Rows about no single company (-1) or without an id never match; if the
    coverage table is too large to broadcast they are scattered instead of
    forming one hot join group.
    """
    never = F.col("company_id").isNull() | (F.col("company_id") == NO_COMPANY)
    spread_by = tuple(c for c in ("page_id", "row_idx", "version_id", "headline") if c in records.columns)
    return flag_matches(
        records, coverage_pairs(company_map, company_info), ["company_id", "country"], "covered",
        never_matches=never, spread_by=spread_by,
    )


def passes_gate():
    return (F.col("company_id") == NO_COMPANY) | F.col("covered")


def universe_gate(records: DataFrame, company_map: DataFrame, company_info: DataFrame) -> DataFrame:
    """Records of covered companies, plus rows about no single company (-1).

    Only existence matters, so duplicate crosswalk or master rows never
    repeat a record; null company ids fail.
    """
    return with_coverage(records, company_map, company_info).filter(passes_gate()).select(*records.columns)


def global_universe(
    company_info: DataFrame, company_map: DataFrame, placeholder: str = DEFAULT_PLACEHOLDER_TICKER
) -> DataFrame:
    """(company_id, company_key) of every active mapped company; crosswalk repeats kept."""
    active = active_companies(company_info, placeholder).select("company_key")
    return company_map.join(active, "company_key").select("company_id", "company_key")


def country_universe(
    company_info: DataFrame, company_map: DataFrame, country: str, placeholder: str = DEFAULT_PLACEHOLDER_TICKER
) -> DataFrame:
    """(ticker, company_id) of one country's active mapped companies."""
    active = active_companies(company_info, placeholder).filter(F.col("listing_country") == country)
    return company_map.join(active.select("company_key", "ticker"), "company_key").select(
        "ticker", "company_id"
    )


def watchlist_filter(records: DataFrame, watchlist: DataFrame, list_id: str) -> DataFrame:
    """Records whose company is on the saved list (-1 and null never are)."""
    members = watchlist.filter(F.col("list_id") == list_id).select("company_id")
    return flag_matches(records, members, ["company_id"], "_listed").filter(
        F.col("_listed") & (F.col("company_id") != NO_COMPANY)
    ).select(*records.columns)


def track_cleanup_candidates(
    company_track: DataFrame, company_map: DataFrame, company_info: DataFrame,
    placeholder: str = DEFAULT_PLACEHOLDER_TICKER,
) -> DataFrame:
    """Tracked ids no longer in the active mapped universe, with their row counts."""
    tracked = company_track.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    universe = global_universe(company_info, company_map, placeholder).select("company_id").distinct()
    return tracked.join(universe, "company_id", "left_anti")


def watchlist_coverage(watchlist: DataFrame, reports: DataFrame) -> DataFrame:
    """Per saved list and publication month: members, members with a loaded report, and the share.

    Only months in which some member has a loaded report appear.  Both
    sides are reduced to distinct (list, company) and (company, month)
    pairs before they meet, and the list sizes are a grouped count joined
    back.
    """
    members = watchlist.select("list_id", "company_id").dropna().distinct()
    sizes = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("members"))
    months = (
        reports.filter(F.col("company_id").isNotNull() & F.col("date_published").isNotNull())
        .select("company_id", F.trunc("date_published", "month").alias("month"))
        .distinct()
    )
    covered = members.join(months, "company_id").groupBy("list_id", "month").agg(
        F.count(F.lit(1)).alias("covered")
    )
    return covered.join(sizes, "list_id").select(
        "list_id", "month", "members", "covered",
        F.round(F.col("covered") * F.lit(100.0) / F.col("members"), 2).alias("covered_pct"),
    )
