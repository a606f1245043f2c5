"""Tracked companies, catalog refreshes and rejected documents, with their effects."""

import datetime as dt

from dossier import jobs
from dossier.config import LoadParams
from dossier.plans.catalog import catalog_refresh, catalog_table
from dossier.schemas import BINARY_FILES, COMPANY_INFO, COMPANY_MAP, LISTING, REPORT_CATALOG, RESULT_PAGES

SEEN = dt.datetime(2025, 3, 5, 8)
DATED = "Mar 04, 2025 09:30 AM"


def listed(version_id, company_id, country="India", broker="B", headline="h", at=SEEN, date=DATED, row=2):
    return (version_id or 0, 1, country, 1, row, at, broker, "", date, "n", f"/company?companyId={company_id}", headline, "Note",
            "2", f"/doc?formatType=4&versionId={version_id}" if version_id else None)


def company_tables(spark, companies):
    info = [(c, "n", None, None, "India", f"IN:{c}", True, "nonfin") for c in companies]
    return spark.createDataFrame([(c, c) for c in companies], COMPANY_MAP), spark.createDataFrame(info, COMPANY_INFO)


def files(spark, names):
    return spark.createDataFrame([(f"file:/x/{name}", SEEN, 3, name.encode()) for name in names], BINARY_FILES)


def test_catalog_refresh_replaces_captured_reports_only(spark, scratch):
    later = SEEN + dt.timedelta(days=1)
    rows = [listed(1, 5, headline="old"), listed(1, 5, headline="new", at=later), listed(2, 5, headline="dated"),
            listed(2, 5, headline="undated", at=later, date="soon"), listed(3, 5, at=later, date=""), listed(None, 5), listed(4, "")]
    listing = spark.createDataFrame(rows, LISTING)
    known = [(v, "B", "", SEEN.date(), 5, "India", f"known {v}", "Note", 2, None) for v in (1, 1, 8, 8)]
    table = catalog_table(spark, f"{scratch}/catalog").create(spark.createDataFrame(known, REPORT_CATALOG))
    none = spark.createDataFrame([(1, 1, "India", 1, SEEN, "cut off")], RESULT_PAGES)
    results = []
    for number in (1, 2):
        refreshed = catalog_refresh(spark, listing, none, table, LoadParams(as_of=dt.date(2020, 1, 1)), f"{scratch}/{number}")
        results.append(sorted((r.version_id, r.headline, r.date_published) for r in refreshed.collect()))
    published = dt.date(2025, 3, 4)
    assert results[0] == results[1] == [
        (1, "new", published), (2, "dated", published), (3, "h", later.date()), (8, "known 8", SEEN.date()), (8, "known 8", SEEN.date())
    ]
    rejected = spark.read.parquet(f"{scratch}/1/rejected").collect()
    assert sorted(r.reason for r in rejected) == ["no_company_id", "no_version_id"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/1/set_aside").collect()] == ["unreadable"]


def test_late_reports_are_found(spark):
    from dossier.operators import activity
    from dossier.operators.records import typed_rows

    rows = [listed(1, 5, at=dt.datetime(2025, 3, 7, 8)), listed(2, 5, at=dt.datetime(2025, 3, 6, 8))]
    typed = typed_rows(spark.createDataFrame(rows, LISTING), jobs.LISTING_RUN.as_of)
    assert [(r.version_id, r.lag_days) for r in activity.late_reports(activity.report_sightings(typed), 2).collect()] == [(1, 3)]
