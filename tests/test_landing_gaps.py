"""Accepted reports without a landed document, on hand-written rows."""

import datetime as dt

from dossier.operators.reconcile import landing_gaps


def test_landing_gaps_keep_the_earliest_accepted_row(spark):
    seen = dt.datetime(2025, 3, 5, 8)

    def row(version_id, headline="h", hour=8, published=dt.date(2025, 3, 4), company=7, broker="A", pages=2, link="formatType=4&", source=0):
        return (1, 1, hour, seen.replace(hour=hour), "India", broker, published, published is None, company, headline, pages,
                version_id, f"/doc?{link}versionId={version_id}", source)

    rows = spark.createDataFrame(
        [row(1, "later", hour=9), row(1, "first"), row(1, "page", source=1), row(2), row(3), row(4, broker="Blocked"),
         row(5, company=8), row(6, company=-1, published=None), row(7, pages=0), row(8, link="formatType=44&"),
         row(9, published=dt.date(2025, 3, 2)), row(10), row(None)],
        "page_id long, page_no int, row_idx int, captured_at timestamp, country string, contributor string, "
        "date_published date, date_defaulted boolean, company_id long, headline string, pages int, version_id long, "
        "doc_href string, source int",
    )
    reports = spark.createDataFrame([("India", 2)], "country string, version_id long")
    payloads = spark.createDataFrame(
        [("file:/x/3.pdf", seen, 1), ("file:/x/010.pdf", seen, 1), ("file:/x/1.pdf.crdownload", seen, 1)],
        "path string, modificationTime timestamp, length long",
    )
    company_map = spark.createDataFrame([(70, 7)], "company_key long, company_id long")
    company_info = spark.createDataFrame([(70, "India")], "company_key long, listing_country string")
    found = landing_gaps(rows, reports, payloads, company_map, company_info, ["Blocked"]).collect()
    assert {(r.version_id, r.headline, r.capture_day) for r in found} == {
        (1, "first", seen.date()), (6, "h", seen.date()), (10, "h", seen.date())
    }
