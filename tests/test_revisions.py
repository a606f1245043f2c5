"""Differences between the catalog and the target, on hand-written rows."""

import datetime as dt

from dossier.operators.reconcile import report_revisions

FIELDS = "version_id long, country string, contributor string, analyst string, date_published date, company_id long, " \
    "headline string, report_type string, pages int"


def row(version_id, headline, day=1, analyst=None, pages=3):
    date = dt.date(2025, 1, day) if day else None
    return version_id, "India", "Broker", analyst, date, 7, headline, "Note", pages


def test_report_revisions_compare_one_row_of_each_side(spark):
    catalog = spark.createDataFrame(
        [row(1, "old"), row(1, "new", day=2), row(1, "undated", day=None), row(2, "same", analyst=""),
         row(3, "undated only", day=None), row(4, "not loaded"), row(5, "Case ", pages=None), row(None, "no key")],
        FIELDS,
    )
    early, late = dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)
    reports = spark.createDataFrame(
        [(*row(1, "zz replaced", day=9), early), (*row(1, "old"), late), (*row(2, "same"), early),
         (*row(3, "x"), early), (*row(5, "case"), early), (*row(None, "no key either"), early)],
        FIELDS + ", loaded_at timestamp",
    )
    found = {tuple(r) for r in report_revisions(catalog, reports).collect()}
    assert found == {
        ("India", 1, "date_published", "2025-01-01", "2025-01-02"), ("India", 1, "headline", "old", "new"),
        ("India", 5, "headline", "case", "Case "), ("India", 5, "pages", "3", None),
    }
