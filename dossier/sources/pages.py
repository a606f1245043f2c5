"""Captured result pages: status, scope header and grid rows.

Page status is decided JVM-side with regular expressions.  Header and grid
rows come from one pass of the standard library's ``html.parser`` inside
``mapInArrow``: pages cross into Python once, in Arrow batches, and only the
columns the parser needs are sent.  A few megabytes of pages are parsed at a
time, which bounds a worker's memory however many pages a task holds.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.config import DEFAULT_COUNTRY_ALIASES, DEFAULT_GRID_ID
from dossier.llm.common import per_batch
from dossier.session import checkpointed

# Cell class prefixes of the grid ("<name>-column") and the text column each fills.
CELL_TEXT_COLUMNS = {
    "contributor": "contributor",
    "analyst": "analyst",
    "date": "date_text",
    "company": "company_text",
    "headline": "headline",
    "doctype": "report_type",
    "pages": "pages_text",
}
# Cells whose first link is kept, and the column that holds its href.
CELL_LINK_COLUMNS = {"company": "company_href", "docimg": "doc_href"}
GRID_FIELDS = (
    "contributor", "analyst", "date_text", "company_text", "company_href",
    "headline", "report_type", "pages_text", "doc_href",
)
# A pager link's page number: up to nine digits, which fit an int.
PAGER_LINK = re.compile(r"Page\$([0-9]{1,9})(?![0-9])")
# Labels of the search-scope header.
SCOPE_LABELS = ("Watch Lists:", "Geographies:")
WATCHLIST_SUFFIX = " Investible"

ROW_STRUCT = T.StructType(
    [T.StructField("row_idx", T.IntegerType())] + [T.StructField(f, T.StringType()) for f in GRID_FIELDS]
)
PASSTHROUGH = (("page_id", T.LongType()), ("run_id", T.LongType()), ("country", T.StringType()),
               ("page_no", T.IntegerType()), ("captured_at", T.TimestampType()), ("status", T.StringType()))
PARSED_PAGE = T.StructType(
    [T.StructField(n, t) for n, t in PASSTHROUGH]
    + [
        T.StructField("scope_label", T.StringType()),
        T.StructField("scope_value", T.StringType()),
        T.StructField("parse_error", T.StringType()),
        T.StructField("rows", T.ArrayType(ROW_STRUCT)),
        T.StructField("last_linked_page", T.LongType()),
    ]
)


def _grid_table_regex(grid_id: str) -> str:
    return r"(?s)<table[^>]*\sid\s*=\s*[\"']?" + grid_id + r"[\"']?[\s>/].*</table>"


EMPTY_RESULT_REGEX = r"<td[^>]*\scolspan\s*=\s*[\"']?16[\"']?[\s>/]"


def status_column(html: Column | str = "html", grid_id: str = DEFAULT_GRID_ID) -> Column:
    """'empty' (explicit no-results cell), 'results' (closed grid table) or 'unreadable'."""
    h = F.col(html) if isinstance(html, str) else html
    return (
        F.when(h.rlike(EMPTY_RESULT_REGEX), "empty")
        .when(h.rlike(_grid_table_regex(grid_id)), "results")
        .otherwise("unreadable")
    )


def page_status(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID) -> DataFrame:
    """Each captured page classified as results, empty or unreadable."""
    return pages.select("page_id", "country", "page_no", status_column("html", grid_id).alias("status"))


def _strip(text: str) -> str:
    return text.strip()


class _PageParser(HTMLParser):
    """Collects the scope header and the grid table's rows of one page."""

    def __init__(self, grid_id: str, want_rows: bool):
        super().__init__(convert_charrefs=True)
        self.grid_id = grid_id
        self.want_rows = want_rows
        self.table_depth = 0
        self.grid_level = None
        self.grid_done = False
        self.rows: list[dict] = []
        self.open_rows: list[int] = []
        self.open_cells: list[dict] = []
        self.header = None
        self.header_cell = None
        self.row_links: list[str] = []

    @staticmethod
    def _classes(attrs) -> list[str]:
        for key, value in attrs:
            if key == "class" and value:
                return value.split()
        return []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.table_depth += 1
            if self.grid_level is None and not self.grid_done and dict(attrs).get("id") == self.grid_id:
                self.grid_level = self.table_depth
        elif tag == "tr":
            if self.grid_level is not None and self.want_rows:
                self.rows.append({})
                self.open_rows.append(len(self.rows) - 1)
                self.row_links = []
        elif tag == "td":
            classes = self._classes(attrs)
            name = None
            if self.grid_level is not None and self.open_rows:
                for cls in classes:
                    if cls.endswith("-column") and cls[: -len("-column")] in (*CELL_TEXT_COLUMNS, *CELL_LINK_COLUMNS):
                        name = cls[: -len("-column")]
                        break
            cell = {"row": self.open_rows[-1] if self.open_rows else None, "name": name, "parts": [], "linked": False}
            self.open_cells.append(cell)
            if self.header is None and self.header_cell is None and "scopeHeader" in classes:
                self.header_cell = {"cell": cell, "text": [], "labels": [], "span": None, "span_depth": 0}
        elif tag == "span":
            hc = self.header_cell
            if hc is not None:
                if hc["span"] is not None:
                    hc["span_depth"] += 1
                elif "scopeLabel" in self._classes(attrs):
                    hc["span"] = []
                    hc["span_depth"] = 1
        elif tag == "a":
            if self.grid_level is not None:
                self.row_links.append(dict(attrs).get("href") or "")
            for cell in reversed(self.open_cells):
                if cell["name"] in CELL_LINK_COLUMNS and cell["row"] is not None:
                    row = self.rows[cell["row"]]
                    column = CELL_LINK_COLUMNS[cell["name"]]
                    if column not in row:
                        row[column] = dict(attrs).get("href")
                    break

    def handle_endtag(self, tag):
        if tag == "table":
            if self.grid_level is not None and self.grid_level == self.table_depth:
                self.grid_level = None
                self.grid_done = True
                self.open_rows.clear()
            self.table_depth = max(0, self.table_depth - 1)
        elif tag == "tr":
            if self.grid_level is not None and self.open_rows:
                self.open_rows.pop()
        elif tag == "td":
            if not self.open_cells:
                return
            cell = self.open_cells.pop()
            if cell["name"] in CELL_TEXT_COLUMNS and cell["row"] is not None:
                row = self.rows[cell["row"]]
                column = CELL_TEXT_COLUMNS[cell["name"]]
                if column not in row:
                    row[column] = "".join(cell["parts"])
            hc = self.header_cell
            if hc is not None and hc["cell"] is cell:
                self.header_cell = None
                if any(_strip(label) in SCOPE_LABELS for label in hc["labels"]):
                    label = next(_strip(lb) for lb in hc["labels"] if _strip(lb) in SCOPE_LABELS)
                    text = "".join(hc["text"])
                    self.header = (label, _strip(text.rsplit(":", 1)[-1]))
        elif tag == "span":
            hc = self.header_cell
            if hc is not None and hc["span"] is not None:
                hc["span_depth"] -= 1
                if hc["span_depth"] == 0:
                    hc["labels"].append("".join(hc["span"]))
                    hc["span"] = None

    def handle_data(self, data):
        for cell in self.open_cells:
            if cell["name"] in CELL_TEXT_COLUMNS:
                cell["parts"].append(data)
        hc = self.header_cell
        if hc is not None:
            hc["text"].append(data)
            if hc["span"] is not None:
                hc["span"].append(data)

    def last_linked_page(self) -> int | None:
        """The greatest page number that the grid's last row, its pager, links to."""
        numbers = [int(n) for link in self.row_links for n in PAGER_LINK.findall(link)]
        return max(numbers, default=None)

    def data_rows(self) -> list[dict]:
        """Rows numbered from 0 in document order, without the first two and the last."""
        out = []
        for idx in range(2, len(self.rows) - 1):
            row = {f: self.rows[idx].get(f) for f in GRID_FIELDS}
            row["row_idx"] = idx
            out.append(row)
        return out


def parse_page(html: str | None, grid_id: str = DEFAULT_GRID_ID, want_rows: bool = True):
    """(scope_label, scope_value, rows, last_linked_page) of one page; the building block of ``parse_pages``."""
    if html is None:
        return None, None, [], None
    parser = _PageParser(grid_id, want_rows)
    parser.feed(html)
    parser.close()
    label, value = parser.header if parser.header else (None, None)
    if not want_rows:
        return label, value, [], None
    return label, value, parser.data_rows(), parser.last_linked_page()


def _arrow_parse(grid_id: str, carried: tuple[str, ...]):
    row_type = pa.struct(
        [pa.field("row_idx", pa.int32())] + [pa.field(f, pa.string()) for f in GRID_FIELDS]
    )

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        html = batch.column(batch.schema.get_field_index("html"))
        status = batch.column(batch.schema.get_field_index("status"))
        labels, values, errors, rows, linked = [], [], [], [], []
        for h, s in zip(html, status):
            try:
                label, value, found, last = parse_page(h.as_py(), grid_id, s.as_py() == "results")
                err = None
            except Exception as exc:  # a malformed page is reported, never fatal
                label, value, found, last, err = None, None, [], None, f"{type(exc).__name__}: {exc}"
            labels.append(label)
            values.append(value)
            errors.append(err)
            rows.append(found)
            linked.append(last)
        names = [n for n, _ in PASSTHROUGH] + list(carried)
        arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
        arrays += [
            pa.array(labels, pa.string()), pa.array(values, pa.string()), pa.array(errors, pa.string()),
            pa.array(rows, pa.list_(row_type)), pa.array(linked, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
            [pa.field(n, a.type) for n, a in zip(names, arrays)]
            + [pa.field("scope_label", pa.string()), pa.field("scope_value", pa.string()),
               pa.field("parse_error", pa.string()), pa.field("rows", pa.list_(row_type)),
               pa.field("last_linked_page", pa.int64())]
        ))

    return run


def parse_pages(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID, carry: dict | None = None) -> DataFrame:
    """One row per page: status, scope header, parse error and the array of grid rows.

    Only 'results' pages have their grid read; every non-null page has its
    header read.  No shuffle: this is a narrow, per-partition operator.
    ``carry`` maps extra output names to column expressions computed in the
    same scan (for example a digest of the html), so the html is read once.
    """
    carry = carry or {}
    prepared = pages.select(
        *[n for n, _ in PASSTHROUGH if n != "status"], "html", status_column("html", grid_id).alias("status"),
        *[expr.alias(name) for name, expr in carry.items()],
    )
    extra = [prepared.schema[name] for name in carry]
    schema = T.StructType(PARSED_PAGE.fields[: len(PASSTHROUGH)] + extra + PARSED_PAGE.fields[len(PASSTHROUGH):])
    return per_batch(prepared, _arrow_parse(grid_id, tuple(carry)), schema)


def scope_ok_column(aliases=DEFAULT_COUNTRY_ALIASES) -> Column:
    """Header check: none passes; a watch list must be '<country> Investible'; a geography the country."""
    label, value, country = F.col("scope_label"), F.col("scope_value"), F.col("country")
    geo = value == country
    for requested, header in aliases:
        geo = geo | ((country == requested) & (value == header))
    return (
        F.when(label.isNull(), F.lit(True))
        .when(label == "Watch Lists:", F.coalesce(value == F.concat(country, F.lit(WATCHLIST_SUFFIX)), F.lit(False)))
        .otherwise(F.coalesce(geo, F.lit(False)))
    )


def scope_audit(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID, aliases=DEFAULT_COUNTRY_ALIASES) -> DataFrame:
    """Each page's scope header checked against the requested country."""
    return parse_pages(pages, grid_id).select(
        "page_id", "country", "scope_label", "scope_value", scope_ok_column(aliases).alias("scope_ok")
    )


def grid_rows(parsed: DataFrame) -> DataFrame:
    """Grid rows of 'results' pages, one row per data row (narrow explode)."""
    return (
        parsed.filter(F.col("status") == "results")
        .select("page_id", "run_id", "country", "page_no", "captured_at", F.explode("rows").alias("r"))
        .select("page_id", "run_id", "country", "page_no", "captured_at", "r.*")
    )


def grid_extract(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID) -> DataFrame:
    """Raw text and first link of each named cell of every readable page's grid rows."""
    return grid_rows(parse_pages(pages, grid_id)).select(
        "page_id", "country", "page_no", "row_idx", *GRID_FIELDS
    )


def quarantine_reason(aliases=DEFAULT_COUNTRY_ALIASES) -> Column:
    return (
        F.when((F.col("status") == "unreadable") | F.col("parse_error").isNotNull(), "unreadable")
        .when((F.col("status") == "results") & ~scope_ok_column(aliases), "scope_mismatch")
    )


def page_quarantine(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID, aliases=DEFAULT_COUNTRY_ALIASES) -> DataFrame:
    """Pages a daily load sets aside: unreadable, scope mismatch, or a repeated capture.

    A repeated capture has the same run, page number and html as a page
    captured earlier.  Html is compared by SHA-256 so the shuffles carry a
    digest instead of the page; the earliest capture of each group is a
    grouped minimum joined back, so many refreshes of one page never sort
    in one task.
    Empty-result pages are never set aside.
    """
    keyed = parse_pages(pages, grid_id, carry={"_html_sha": F.sha2(F.col("html"), 256)})
    group = ["run_id", "page_no", "_html_sha"]
    earliest = keyed.groupBy(*group).agg(F.min(F.struct("captured_at", "page_id")).alias("_first"))
    ranked = keyed.join(earliest, group, "left").withColumn(
        "_n", F.when(F.struct("captured_at", "page_id") == F.col("_first"), 1).otherwise(2)
    )
    reason = F.coalesce(
        quarantine_reason(aliases),
        F.when((F.col("status") == "results") & (F.col("_n") > 1), "duplicate_capture"),
    )
    return ranked.withColumn("reason", reason).filter(
        F.col("reason").isNotNull() & (F.col("status") != "empty")
    ).select("page_id", "run_id", "country", "page_no", "reason")


def capture_gaps(pages: DataFrame, grid_id: str = DEFAULT_GRID_ID, aliases=DEFAULT_COUNTRY_ALIASES) -> DataFrame:
    """Pages that a search run should hold but has no usable capture of.

    A run's last page is the greatest one captured or linked by the pager of a
    page with results.  ``reason`` is ``not_captured``, ``scope_mismatch``
    (another search's results were captured) or ``unreadable``.
    """
    run = ["run_id", "country"]
    has_content = F.col("status").isin("results", "empty")
    captures = checkpointed(
        parse_pages(pages, grid_id).groupBy(*run, "page_no").agg(
            F.count(F.lit(1)).alias("attempts"), F.max("last_linked_page").alias("linked"),
            F.max(has_content).alias("readable"), F.max(has_content & scope_ok_column(aliases)).alias("usable"),
        )
    )
    last = captures.groupBy(*run).agg(F.greatest(F.max("page_no"), F.max("linked")).cast("int").alias("last")).filter("last >= 1")
    expected = last.select(*run, F.explode(F.sequence(F.lit(1), "last")).alias("page_no"))
    reason = (
        F.when(F.col("attempts").isNull(), "not_captured").when(F.col("readable"), "scope_mismatch").otherwise("unreadable")
    )
    return expected.join(captures, [*run, "page_no"], "left").filter(~F.coalesce("usable", F.lit(False))).select(
        *run, "page_no", reason.alias("reason"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    )
