"""Captured pages: rendered grid rows parse back to the same cells; status and scope rules."""

import datetime as dt
import html
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dossier import jobs
from dossier.schemas import RESULT_PAGES
from dossier.sources import pages
from dossier.sources.tables import Tables

CELLS = [("contributor", "contributor"), ("analyst", "analyst"), ("date", "date_text"), ("company", "company_text"),
         ("headline", "headline"), ("doctype", "report_type"), ("pages", "pages_text")]


def cell(name, text, href=None):
    if text is None and href is None:
        return ""
    inner = html.escape(text or "")
    if href is not None:
        inner = f'<a href="{html.escape(href)}">{inner}</a>'
    return f'<td class="{name}-column">{inner}</td>'


def render(rows, header=None, grid_id="research_results_grid"):
    """A result page in the portal's layout, built for the test from grid rows."""
    head = ""
    if header:
        label, value = header
        head = f'<table><tr><td class="scopeHeader"><span class="scopeLabel">{label}</span> {html.escape(value)}</td></tr></table>'
    body = []
    for r in rows:
        tds = "".join(
            cell(name, r[col], r["company_href"] if name == "company" else None) for name, col in CELLS
        )
        doc = f'<td class="docimg-column"><a href="{html.escape(r["doc_href"])}"><img src="/i.gif"/></a></td>' if r["doc_href"] is not None else '<td class="docimg-column"></td>'
        body.append(f'<tr class="gridRow"><td><input type="checkbox"/></td>{tds}{doc}</tr>')
    return (
        f'<html><body>{head}<table id="{grid_id}"><tr><th>Results</th></tr><tr><th>C</th></tr>'
        + "".join(body) + '<tr class="pager"><td>1 2 3</td></tr></table></body></html>'
    )


def page_frame(spark, docs):
    rows = [(i + 1, 1, country, 1, dt.datetime(2025, 6, 1), doc) for i, (country, doc) in enumerate(docs)]
    return spark.createDataFrame(rows, RESULT_PAGES)


def test_rendered_listing_rows_round_trip(spark, data_root):
    listing = Tables(spark, os.path.join(data_root, "odd")).listing
    sample = listing.filter(F.col("page_id") == listing.agg(F.min("page_id")).first()[0]).dropDuplicates(["row_idx"])
    rows = [r.asDict() for r in sample.orderBy("row_idx").collect()]
    for r in rows:
        for key in ("contributor", "analyst", "date_text", "company_text", "headline", "report_type", "pages_text"):
            if r[key] is not None:
                r[key] = r[key].replace("\r", "")
    doc = render(rows)
    got = pages.grid_extract(page_frame(spark, [("India", doc)])).orderBy("row_idx").collect()
    assert len(got) == len(rows)
    for i, (g, want) in enumerate(zip(got, rows)):
        assert g.row_idx == i + 2
        for _, col in CELLS:
            assert g[col] == want[col]
        assert g.company_href == want["company_href"]
        assert g.doc_href == want["doc_href"]


def test_status_and_empty_grids(spark):
    no_rows = render([])
    docs = [
        ("India", no_rows),
        ("India", "<html><body><p>No grid here</p></body></html>"),
        ("India", '<table><tr><td colspan="16">No results found</td></tr></table>'),
        ("India", no_rows[: len(no_rows) // 2]),
        ("India", None),
    ]
    df = page_frame(spark, docs)
    status = [r.status for r in pages.page_status(df).orderBy("page_id").collect()]
    assert status == ["results", "unreadable", "empty", "unreadable", "unreadable"]
    assert pages.grid_extract(df).count() == 0


def test_nbsp_company_cell_is_blank(spark):
    row = {c: "x" for _, c in CELLS}
    row.update(company_text="\xa0", company_href=None, doc_href="/doc?formatType=4&versionId=9", pages_text="3")
    doc = render([row]).replace("&#xa0;", "&nbsp;")
    got = pages.grid_extract(page_frame(spark, [("India", doc)])).collect()
    assert got[0].company_text == "\xa0" and got[0].company_href is None


@pytest.mark.parametrize(
    "country,header,ok",
    [
        ("South Korea", ("Geographies:", "Korea, South"), True),
        ("India", ("Geographies:", "Korea, South"), False),
        ("India", ("Geographies:", "India"), True),
        ("India", ("Watch Lists:", "India Investible"), True),
        ("India", ("Watch Lists:", "Thailand Investible"), False),
        ("India", None, True),
        ("India", ("Other:", "India"), True),
    ],
)
def test_scope_audit(spark, country, header, ok):
    df = page_frame(spark, [(country, render([], header=header))])
    row = pages.scope_audit(df).collect()[0]
    assert row.scope_ok is ok
    if header and header[0] in ("Geographies:", "Watch Lists:"):
        assert (row.scope_label, row.scope_value) == header
    else:
        assert row.scope_label is None and row.scope_value is None


def test_quarantine_reasons(spark):
    good = render([], header=("Geographies:", "India"))
    docs = [("India", good), ("India", good), ("India", render([], header=("Geographies:", "China"))), ("India", None),
            ("India", '<table><tr><td colspan="16">No results found</td></tr></table>')]
    rows = [(i + 1, 7, c, 1, dt.datetime(2025, 6, 1, 8, i), d) for i, (c, d) in enumerate(docs)]
    df = spark.createDataFrame(rows, RESULT_PAGES)
    got = {r.page_id: r.reason for r in pages.page_quarantine(df).collect()}
    assert got == {2: "duplicate_capture", 3: "scope_mismatch", 4: "unreadable"}


def test_pages_are_parsed_a_few_megabytes_at_a_time(spark, monkeypatch):
    frame = type(spark.range(0))
    given = []
    monkeypatch.setattr(frame, "mapInArrow", lambda self, run, schema: given.append((self, run)) or self)
    long_page = F.concat(F.lit("<p>"), F.repeat(F.lit("x"), 1 << 20), F.lit("</p>"))
    pages.parse_pages(spark.range(40).select(
        F.col("id").alias("page_id"), F.lit(1).cast("long").alias("run_id"), F.lit("India").alias("country"),
        F.lit(1).alias("page_no"), F.current_timestamp().alias("captured_at"), long_page.alias("html"),
    ))
    (prepared, run), = given
    [batch] = prepared.toArrow().combine_chunks().to_batches()
    parsed = [part.num_rows for part in run(iter([batch]))]
    assert sum(parsed) == 40 and max(parsed) <= 8


def test_jobs_send_pages_to_python_in_small_batches(spark, data_root):
    jobs.page_status(spark, os.path.join(data_root, "odd"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    long_pages = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("html"))
    sent = [r.bytes for r in long_pages.mapInArrow(sizes, "bytes long").collect()]
    assert sum(sent) >= 40 << 20 and max(sent) <= 6 << 20
