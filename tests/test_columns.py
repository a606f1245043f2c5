"""Edge cases of the column functions and row filters, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from dossier.functions.text import safe_title, strip_ws
from dossier.functions.urls import query_param_id
from dossier.operators import filters, records
from dossier.schemas import LISTING

AS_OF = dt.date(2025, 5, 31)


def listing_rows(spark, **cells):
    """One listing row per value list position; unspecified cells are None."""
    n = max(len(v) for v in cells.values())
    rows = []
    for i in range(n):
        row = {c: None for c in LISTING.fieldNames()}
        row.update(page_id=1, run_id=1, country="India", page_no=1, row_idx=i + 2,
                   captured_at=dt.datetime(2025, 5, 30, 8, 0))
        for name, values in cells.items():
            row[name] = values[i]
        rows.append(tuple(row[c] for c in LISTING.fieldNames()))
    return spark.createDataFrame(rows, LISTING)


def test_query_param_ids(spark):
    hrefs = [
        "/doc?versionId=&versionId=7", "/doc?versionId=a%20b+c", "/doc?versionid=5", "/doc?formatType=4&versionId=12#frag",
        "/doc?versionId=12#x&versionId=13", "/doc?versionId=1%2B2", "/doc", None, "/doc?versionId=x&versionId=9",
        "/company?tab=profile&companyId=300000073",
    ]
    df = spark.createDataFrame([(h,) for h in hrefs], "h string")
    got = [r[0] for r in df.select(query_param_id("h", "versionId")).collect()]
    assert got == [7, None, None, 12, 12, None, None, None, None, None]
    decoded = df.select(F.try_url_decode(F.regexp_extract("h", r"versionId=([^&]+)", 1))).collect()[1][0]
    assert decoded == "a b c"
    company = df.select(query_param_id("h", "companyId")).collect()[-1][0]
    assert company == 300000073


def test_publish_dates_fall_back_to_run_date(spark):
    texts = ["mar 5, 2024 9:3 pm", "March 5, 2024 9:30 PM", "Mar 5, 2024", "Jan  06,  2025 06:17 PM\nUpdated",
             "09:30 AM", None, "Mar 05, 2025 09:30 AM"]
    df = listing_rows(spark, date_text=texts)
    got = [(r.date_published, r.date_defaulted) for r in records.publish_dates(df, AS_OF).orderBy("row_idx").collect()]
    assert got == [
        (dt.date(2024, 3, 5), False), (AS_OF, True), (AS_OF, True), (dt.date(2025, 1, 6), False),
        (AS_OF, True), (AS_OF, True), (dt.date(2025, 3, 5), False),
    ]


def test_strip_matches_python_whitespace(spark):
    every_space = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    samples = ["\n\tAnalyst\xa0", every_space + "a b" + every_space, "　", "", None, "x​y"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [s.strip() if s is not None else None for s in samples]


def test_safe_title(spark):
    df = spark.createDataFrame([("Q1: Buy / Hold?",), ('a<b>c"d\\e|f*g\th',), (None,)], "h string")
    assert [r[0] for r in df.select(safe_title("h")).collect()] == ["Q1BuyHold", "abcdefg\th", None]


def test_pdf_marker_and_page_counts(spark):
    df = listing_rows(
        spark,
        doc_href=["/doc?versionId=1&formatType=4", "/doc?formatType=44&versionId=2", "/doc?formatType=4&versionId=3",
                  None, "/doc?formatType=4&versionId=5", "/doc?formatType=4&versionId=6", "/doc?formatType=4&versionId=7",
                  "/doc?formatType=4&versionId=8"],
        pages_text=["0", "-1", "N/A", "", "1.5", "007", "١٢", " 12\n"],
    )
    assert [r.row_idx for r in filters.pdf_links_only(df).collect()] == [4, 6, 7, 8, 9]
    kept = filters.valid_page_count(df).orderBy("row_idx").collect()
    assert [(r.pages_text, r.pages) for r in kept] == [("007", 7), (" 12\n", 12)]


def test_blank_company_is_no_single_company(spark):
    df = listing_rows(
        spark,
        company_text=["\xa0", "", "Acme", "Acme", " "],
        company_href=[None, None, "/company?companyId=42", "/company?companyid=42", None],
        contributor=["Broker A", "Blocked Broker", "Broker A", None, "  Blocked Broker\n"],
    )
    typed = records.report_project(df, AS_OF).orderBy("row_idx").collect()
    assert [r.company_id for r in typed] == [-1, -1, 42, None, -1]
    positions = filters.non_company_rows(df, ["Blocked Broker"]).orderBy("row_idx").collect()
    assert [r.row_idx for r in positions] == [2]
    assert filters.exclude_contributors(df, ["Blocked Broker"]).count() == 3
    assert filters.exclude_contributors(df, []).count() == 5


def test_backfill_eligible_drops_null_contributors(spark):
    from dossier.schemas import REPORT_CATALOG

    rows = [
        (1, None, "a", dt.date(2025, 1, 1), 5, "India", "h", "t", 1, "x"),
        (2, "", "a", dt.date(2025, 1, 1), 5, "India", "h", "t", 1, "x"),
        (3, "Broker", "a", dt.date(2023, 1, 1), 5, "India", "h", "t", 1, "x"),
        (4, "Broker", "a", None, 5, "India", "h", "t", 1, "x"),
        (5, "Excluded", "a", dt.date(2025, 1, 1), 5, "India", "h", "t", 1, "x"),
        (6, "Broker", "a", dt.date(2025, 1, 1), 5, "India", "h", "t", 1, "x"),
    ]
    df = spark.createDataFrame(rows, REPORT_CATALOG)
    got = filters.backfill_eligible(df, dt.date(2024, 1, 1), ["Excluded"], [6])
    assert [r.version_id for r in got.collect()] == [2]
    assert sorted(r.version_id for r in filters.backfill_eligible(df, dt.date(2024, 1, 1)).collect()) == [2, 5, 6]


def test_placeholder_tickers(spark):
    from dossier.schemas import COMPANY_INFO

    rows = [(i, f"c{i}", None, None, "India", t, True, "nonfin") for i, t in
            enumerate(["DXOLD1", None, "DOLD", "D_OLD7", "IN:ABC"])]
    rows.append((9, "c9", None, None, "India", "IN:FIN", True, "fin"))
    rows.append((10, "c10", None, None, "India", "IN:NUL", None, "nonfin"))
    df = spark.createDataFrame(rows, COMPANY_INFO)
    assert sorted(r.ticker for r in filters.active_companies(df).collect()) == ["DOLD", "IN:ABC"]


def test_utc_date_ignores_session_time_zone(spark):
    from dossier.functions.dates import utc_date

    instant = dt.datetime(2025, 6, 1, 2, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("ts")).first()[0] == dt.date(2025, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
