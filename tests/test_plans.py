"""Properties of the composed jobs, and brute-force checks of the approximate and graph queries."""

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dossier import jobs
from dossier.operators import activity, graph, metrics, payloads as pl, reconcile, records
from dossier.schemas import BINARY_FILES, COMPANY_INFO, COMPANY_MAP, REPORT_CATALOG, REPORTS
from dossier.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


def test_until_first_seen_is_subset_of_new_reports(spark, odd, data_root):
    stops = jobs.until_first_seen(spark, os.path.join(data_root, "odd")).select("page_id", "row_idx")
    new = jobs.new_reports(spark, os.path.join(data_root, "odd")).select("page_id", "row_idx")
    assert stops.subtract(new).count() == 0


def _typed(spark, rows):
    """Typed rows made up for the test: (run_id, row_idx, version_id, pdf)."""
    data = []
    for run_id, row_idx, version_id, pdf in rows:
        data.append((row_idx, run_id, 1, row_idx, dt.datetime(2025, 5, 1), "India", "B", "", dt.date(2025, 5, 1), False,
                     False, -1, "h", "t", 3, version_id,
                     f"/doc?formatType={'4' if pdf else '2'}&versionId={version_id}", f"India/-1/{version_id}.pdf"))
    schema = ("page_id bigint, run_id bigint, page_no int, row_idx int, captured_at timestamp, country string, "
              "contributor string, analyst string, date_published date, date_defaulted boolean, company_blank boolean, "
              "company_id bigint, headline string, report_type string, pages int, version_id bigint, doc_href string, "
              "object_key string")
    return spark.createDataFrame(data, schema)


def test_stop_at_first_known(spark):
    empty_dims = (spark.createDataFrame([], COMPANY_MAP), spark.createDataFrame([], COMPANY_INFO))
    loaded = spark.createDataFrame([(2, "India", None, None, None, -1, None, None, None, None, None)], REPORTS)
    typed = _typed(spark, [(1, 2, 1, True), (1, 3, 2, True), (1, 4, 3, True), (2, 2, 2, False), (2, 3, 4, True)])
    candidates = reconcile.stop_candidates(typed, *empty_dims)
    kept = sorted((r.run_id, r.row_idx) for r in reconcile.until_first_seen(candidates, loaded).collect())
    assert kept == [(1, 2), (2, 3)]
    new = reconcile.new_reports(typed, loaded)
    assert sorted(r.version_id for r in new.filter(F.col("run_id") == 1).collect()) == [1, 3]


def test_payload_status_cases(spark):
    files = [("file:/l/1/20.html", 1), ("file:/l/1/30.docx", 1), ("file:/l/1/40.pdf", 1), ("file:/l/1/40.html", 2),
             ("file:/l/1/50.PDF", 1), ("file:/l/1/60.pdf.crdownload", 1)]
    payloads = spark.createDataFrame(
        [(p, dt.datetime(2025, 1, 1, 0, m), 3, b"abc") for p, m in files], BINARY_FILES
    )
    catalog = spark.createDataFrame(
        [(v, "B", "", dt.date(2025, 1, 1), 1, "India", "h", "t", 1, "x") for v in (10, 20, 30, 40, 50, 60)], REPORT_CATALOG
    )
    got = {r.version_id: r.status for r in pl.attach_payloads(catalog, payloads).collect()}
    assert got == {10: "missing", 20: "rejected", 30: "needs_conversion", 40: "ready", 50: "missing", 60: "missing"}
    kept = sorted(r.version_id for r in pl.drop_html_reports(catalog, payloads).collect())
    assert kept == [10, 30, 50, 60]


def test_missing_reports_never_repeat_for_crosswalk_duplicates(spark):
    catalog = spark.createDataFrame([(1, "B", "", dt.date(2025, 1, 1), 7, "India", "h", "t", 1, "x")] * 2, REPORT_CATALOG)
    reports = spark.createDataFrame([], REPORTS)
    cmap = spark.createDataFrame([(70, 7), (70, 7), (71, 7)], COMPANY_MAP)
    info = spark.createDataFrame([(70, "A", None, None, "India", "T", True, "nonfin"),
                                  (71, "B", None, None, "India", "T", True, "nonfin")], COMPANY_INFO)
    assert reconcile.missing_reports(catalog, reports, cmap, info, dt.date(2024, 1, 1)).count() == 1


def test_counts_shares_and_quota(spark):
    start, end = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2)
    reports = spark.createDataFrame([(1, "India", None, None, None, 1, None, None, None, None, dt.datetime(2025, 6, 1, 5)),
                                     (1, "India", None, None, None, 1, None, None, None, None, dt.datetime(2025, 6, 1, 6)),
                                     (2, "Japan", None, None, None, 1, None, None, None, None, dt.datetime(2025, 6, 1, 7))],
                                    REPORTS)
    share = {r.country: (r.n, r.share_pct) for r in metrics.country_share(spark, reports, ["India", "Vietnam"], start, end).collect()}
    assert share == {"India": (1, 50.0), "Vietnam": (0, 0.0), "missing": (1, 50.0)}
    zero = metrics.country_share(spark, reports, ["India"], end, end + dt.timedelta(days=1)).collect()
    assert all(r.share_pct is None and r.n == 0 for r in zero)
    quota = metrics.backfill_quota(reports, 1, start, end).collect()[0]
    assert (quota.stored, quota.remaining) == (2, 0)
    summary = metrics.run_summary(reports, start, start + dt.timedelta(seconds=119.6)).collect()[0]
    assert (summary.elapsed_seconds, summary.minutes, summary.seconds) == (120, 2, 0)


def test_crosswalk_components_match_union_find(spark, odd):
    edges = [(r.company_key, r.company_id) for r in odd.company_map.dropna().collect()]
    edges += [(900, 1), (901, 1), (901, 2), (902, 2), (903, 3)]
    cmap = spark.createDataFrame(edges + [(904, None)], COMPANY_MAP)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, i in edges:
        parent[find(("k", k))] = find(("i", i))
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    expected = {}
    for group in members.values():
        keys = [v for t, v in group if t == "k"]
        ids = [v for t, v in group if t == "i"]
        for k in keys:
            expected[k] = (min(keys), len(keys), len(ids))
    expected[904] = (904, 1, 0)
    got = {r.company_key: (r.component, r.keys, r.ids) for r in graph.crosswalk_components(cmap).collect()}
    assert got == expected


def test_approximate_aggregates_within_bounds(spark, odd, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_distinct_companies(spark, folder).collect()
    catalog = Tables(spark, folder).report_catalog
    exact = {(r.country, r.month): r.n for r in catalog.filter((F.col("company_id") != -1) & F.col("date_published").isNotNull())
             .groupBy("country", F.trunc("date_published", "month").alias("month"))
             .agg(F.count_distinct("company_id").alias("n")).collect()}
    close = sum(abs(r.companies - exact[(r.country, r.month)]) <= 0.05 * exact[(r.country, r.month)] for r in approx)
    assert close >= 0.95 * len(approx)
    lags = activity.capture_lags(activity.report_sightings(records.typed_rows(Tables(spark, folder).listing,
                                                                              jobs.LISTING_RUN.as_of)))
    by_country = defaultdict(list)
    for r in lags.select("country", "lag_days").collect():
        by_country[r.country].append(r.lag_days)
    for r in jobs.capture_lag_quantiles(spark, folder).collect():
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.n == n and r.min_lag == values[0] and r.max_lag == values[-1]
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= max(1, 0.01 * n)
