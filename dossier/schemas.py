"""Declared schemas of every table the jobs read or write.

Schemas are declared once and never inferred, so a CSV or JSON batch can
never change a column's type from one run to the next.
"""

from pyspark.sql import types as T

S, L, I, D, B, TS, BIN = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.BooleanType(),
    T.TimestampType(),
    T.BinaryType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RESULT_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("country", S), ("page_no", I), ("captured_at", TS), ("html", S)
)

LISTING_CELLS = (
    "contributor", "analyst", "date_text", "company_text", "company_href",
    "headline", "report_type", "pages_text", "doc_href",
)

LISTING = _struct(
    ("page_id", L), ("run_id", L), ("country", S), ("page_no", I), ("row_idx", I), ("captured_at", TS),
    *[(c, S) for c in LISTING_CELLS],
)

# The ten report fields, in the order the warehouse table declares them.
REPORT_FIELDS = (
    ("version_id", L), ("country", S), ("contributor", S), ("analyst", S), ("date_published", D),
    ("company_id", L), ("headline", S), ("report_type", S), ("pages", I), ("object_key", S),
)
REPORT_RECORD = _struct(*REPORT_FIELDS)
REPORT_COLUMNS = tuple(n for n, _ in REPORT_FIELDS)

REPORTS = _struct(*REPORT_FIELDS, ("loaded_at", TS))

REPORT_CATALOG = _struct(
    ("version_id", L), ("contributor", S), ("analyst", S), ("date_published", D), ("company_id", L),
    ("country", S), ("headline", S), ("report_type", S), ("pages", I), ("doc_href", S),
)
CATALOG_COLUMNS = tuple(REPORT_CATALOG.fieldNames())

COMPANY_INFO = _struct(
    ("company_key", L), ("company_name", S), ("bbg_code", S), ("isin", S), ("listing_country", S),
    ("ticker", S), ("price_active", B), ("company_type", S),
)
COMPANY_MAP = _struct(("company_key", L), ("company_id", L))
COMPANY_TRACK = _struct(("company_id", L), ("added_on", D), ("source", S))
WATCHLIST = _struct(("list_id", S), ("company_id", L))
BINARY_FILES = _struct(("path", S), ("modificationTime", TS), ("length", L), ("content", BIN))

TABLES = {
    "result_pages": RESULT_PAGES,
    "listing": LISTING,
    "report_catalog": REPORT_CATALOG,
    "reports": REPORTS,
    "company_info": COMPANY_INFO,
    "company_map": COMPANY_MAP,
    "company_track": COMPANY_TRACK,
    "watchlist": WATCHLIST,
    "payloads": BINARY_FILES,
    "bundles": BINARY_FILES,
}

# Typed record made from one grid row (see operators.records.report_project).
PROJECTED_COLUMNS = (
    "page_id", "row_idx", "country", "contributor", "analyst", "date_published", "date_defaulted",
    "company_id", "headline", "report_type", "pages", "version_id", "object_key",
)

# Rows a load accepts: the report fields keyed by (country, version_id).
ACCEPTED_COLUMNS = (
    "country", "version_id", "contributor", "analyst", "date_published", "company_id",
    "headline", "report_type", "pages", "object_key", "date_defaulted",
)

ACCEPTED_DDL = (
    "country string, version_id bigint, contributor string, analyst string, date_published date, "
    "company_id bigint, headline string, report_type string, pages int, object_key string, date_defaulted boolean"
)
