"""Coverage spells, crosswalk suggestions, capture gaps, slots and shortlists on hand-written rows."""

import datetime as dt
import random

from dossier.operators import coverage, graph, metrics, reconcile, sightings
from dossier.schemas import COMPANY_INFO, COMPANY_MAP, LISTING, REPORT_CATALOG, REPORTS, RESULT_PAGES
from dossier.sources import pages
from tests.test_pages import render

FIRST = dt.date(2024, 1, 1)
SEEN = dt.datetime(2025, 3, 5, 8)


def catalog_row(version_id, broker="A", company=7, day=0, country="India"):
    return (version_id, broker, "", FIRST + dt.timedelta(days=day), company, country, "h", "Note", 2, None)


def test_a_pause_longer_than_the_gap_starts_a_new_spell(spark):
    rows = [catalog_row(1), catalog_row(2, day=180), catalog_row(2, day=180, country="China"), catalog_row(3, day=361)]
    rows += [catalog_row(4, broker="a", day=541), catalog_row(5, broker="\u00a0"), catalog_row(6, company=-1, day=900)]
    found = coverage.broker_coverage_spells(spark.createDataFrame(rows, REPORT_CATALOG), 180).collect()
    days = {(r.contributor, (r.started - FIRST).days, (r.last_report - FIRST).days, r.reports, r.active) for r in found}
    assert days == {("A", 0, 180, 2, False), ("A", 361, 361, 1, True), ("a", 541, 541, 1, True)}


def listed(page_id, name, company_id, version_id, at=SEEN):
    return (page_id, 1, "India", 1, 2, at, "B", "", "", name, f"/company?companyId={company_id}", "h", "Note", "2",
            f"/doc?formatType=4&versionId={version_id}")


def test_only_one_matching_company_is_suggested(spark):
    listing = spark.createDataFrame(
        [listed(1, " Acme  Foods ", 10, 1), listed(1, " Acme  Foods ", 10, 1), listed(2, "ACME FOODS", 10, 2),
         listed(3, "Twin Ltd", 11, 3), listed(4, "Nobody", 12, 4), listed(5, "Mapped", 13, 5), listed(6, " ", 14, 6)], LISTING
    )
    info = [(1, "Acme Foods"), (2, "Twin Ltd"), (3, "twin ltd"), (4, "Nobody"), (5, "Mapped")]
    info = spark.createDataFrame([(k, n, None, None, "India", None, True, "nonfin") for k, n in info], COMPANY_INFO)
    mapped = spark.createDataFrame([(4, 99), (5, 13)], COMPANY_MAP)
    found = graph.crosswalk_suggestions(listing, mapped, info).collect()
    assert {tuple(r) for r in found} == {(10, "ACME FOODS", 2, 1, 1), (11, "Twin Ltd", 1, 2, None), (12, "Nobody", 1, 0, None)}


def test_pages_linked_by_a_pager_are_expected(spark):
    grid = render([]).replace("<td>1 2 3</td>", "<td><a href=\"javascript:go('Page$2')\">2</a> <a href=\"x('Page$4')\">4</a></td>")
    other = render([], header=("Geographies:", "China"))
    captures = [(1, 1, grid), (1, 2, "cut off"), (1, 2, other), (1, 3, "cut off"), (1, 3, "again"), (2, 2, render([])), (3, 1, None)]
    rows = [(i, run, "India", page, SEEN, html) for i, (run, page, html) in enumerate(captures)]
    found = pages.capture_gaps(spark.createDataFrame(rows, RESULT_PAGES)).collect()
    assert {(r.run_id, r.page_no, r.reason, r.attempts) for r in found} == {
        (1, 2, "scope_mismatch", 2), (1, 3, "unreadable", 2), (1, 4, "not_captured", 0), (2, 1, "not_captured", 0), (3, 1, "unreadable", 1),
    }


def test_slots_are_dealt_in_turn(spark):
    rng = random.Random(8)
    rows = [catalog_row(i, day=rng.randrange(9), country=rng.choice(["India"] * 8 + ["China", "Taiwan"])) for i in range(60)]
    missing = spark.createDataFrame(rows + rows[:5], REPORT_CATALOG)
    waiting = {}
    for row in sorted(rows, key=lambda r: (-r[3].toordinal(), r[0])):
        waiting.setdefault(row[5], []).append(row)
    total, dealt, turn = {c: len(w) for c, w in waiting.items()}, [], 1
    while any(waiting.values()):
        now = sorted((w.pop(0) for w in waiting.values() if w), key=lambda r: (-r[3].toordinal(), r[0]))
        dealt += [(turn, r[5], r[0], total[r[5]]) for r in now]
        turn += 1
    for n in (0, 17, 1000):
        found = reconcile.backfill_allocation(missing, n).orderBy("slot").collect()
        assert [r.slot for r in found] == list(range(1, min(n, 60) + 1))
        assert [(r["round"], r.country, r.version_id, r.country_gaps) for r in found] == dealt[:n]


def test_shortlist_is_the_greedy_one(spark):
    rng = random.Random(9)
    own = {f"B{i}": set(rng.sample(range(40), rng.randrange(1, 15))) for i in range(12)}
    rows = [catalog_row(i, f" {b} ", c) for i, (b, c) in enumerate((b, c) for b, found in own.items() for c in found)]
    info = spark.createDataFrame([(k, "n", None, None, "India", None, True, "nonfin") for k in range(40)], COMPANY_INFO)
    mapped = spark.createDataFrame([(k, k) for k in range(40)], COMPANY_MAP)
    everything, covered, expected = set().union(*own.values()), set(), []
    while 100 * len(covered) < 90 * len(everything):
        best = min(own, key=lambda b: (-len(own[b] - covered), b))
        expected.append((len(expected) + 1, best, len(own[best] - covered), len(covered | own[best])))
        covered |= own[best]
    found = coverage.broker_shortlist(spark.createDataFrame(rows, REPORT_CATALOG), mapped, info, 90).orderBy("rank").collect()
    assert [(r["rank"], r.contributor, r.added, r.covered) for r in found] == expected
    assert coverage.broker_shortlist(spark.createDataFrame([], REPORT_CATALOG), mapped, info).count() == 0


def loaded(version_id, at, country="India", headline="h", broker="A"):
    return (version_id, country, broker, "", FIRST, 7, headline, "Note", 2, "k", at)


def test_copies_loaded_at_or_after_the_capture_do_not_count(spark):
    hour, week = dt.timedelta(hours=1), dt.timedelta(days=7)
    listing = spark.createDataFrame([listed(i, "n", 7, 1, SEEN + i * week) for i in range(5)] + [listed(9, "n", 7, 2)], LISTING)
    reports = spark.createDataFrame(
        [loaded(1, SEEN), loaded(1, SEEN + 2 * week - hour, headline="new"), loaded(1, SEEN + 2 * week - hour, headline="also"),
         loaded(2, SEEN - hour, country="China")], REPORTS
    )
    found = {r.page_id: (r.is_new, r.held_headline) for r in sightings.new_when_captured(listing, reports).collect()}
    assert found == {0: (True, None), 1: (False, "h"), 2: (False, "new"), 3: (False, "new"), 4: (False, "new"), 9: (True, None)}


def test_subtotals_are_told_from_missing_values(spark):
    rows = [loaded(1, SEEN), loaded(1, SEEN, headline="copy", broker=None), loaded(2, SEEN, country="China")]
    cube = coverage.report_cube(spark.createDataFrame(rows, REPORTS)).collect()
    by_broker = {(r.contributor, r.all_contributors): r.reports for r in cube if r.all_countries and r.all_months}
    assert by_broker == {("A", False): 2, (None, False): 1, (None, True): 2}
    assert coverage.report_cube(spark.createDataFrame([], REPORTS)).count() <= 1


def test_reports_after_the_backfill_began_are_its_own(spark):
    start, end = SEEN, SEEN + dt.timedelta(hours=9)
    began = SEEN + dt.timedelta(hours=5)
    rows = [loaded(1, start), loaded(1, began), loaded(2, began), loaded(3, start, country="China"), loaded(4, end)]
    counts = metrics.country_counts(spark, spark.createDataFrame(rows, REPORTS), ["India", "Taiwan"], start, end, began)
    assert {r.country: r.n for r in counts.collect()} == {"India": 1, "Taiwan": 0, "missing": 2}
