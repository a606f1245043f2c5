"""Ready-to-run jobs over a folder of input tables: ``job(spark, folder) -> DataFrame``.

Each job reads the tables it needs from ``<folder>/<table>.parquet`` and
runs one operator or plan with the sample-run settings below.  Jobs
that write (documents, upserts, CSV files) work on their own copy of the
target table in a fresh folder under the session's checkpoint folder, so
the input folder is never modified, and return their result read back
from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.config import BackfillParams, LoadParams
from dossier.operators import activity, coverage, filters, graph, metrics, payloads as pl, reconcile, records, sightings, universe
from dossier.plans import archive, backfill as bf, catalog, export, initial, load, tracked
from dossier.schemas import ACCEPTED_COLUMNS, COMPANY_TRACK
from dossier.session import new_run_dir, prepare_session
from dossier.sources import archives, pages, warehouse
from dossier.sources.keyed_table import KeyedTable
from dossier.sources.store import ObjectStore
from dossier.sources.tables import Tables

# Settings of the sample run every job uses.  Countries of the portal search:
COUNTRIES = (
    "India", "China", "South Korea", "Hong Kong", "Taiwan", "Thailand",
    "Singapore", "Indonesia", "Malaysia", "Vietnam", "Philippines",
)
# A catch-up run over the page captures (June 2025) ...
PAGES_RUN = LoadParams(
    as_of=dt.date(2025, 6, 30), countries=COUNTRIES, lookback_days=30,
    blocked_contributors=("Lotusgate Capital",),
)
# ... and over the earlier grid-row captures (January to May 2025).
LISTING_RUN = LoadParams(
    as_of=dt.date(2025, 5, 31), countries=COUNTRIES, lookback_days=150,
    blocked_contributors=("Lotusgate Capital",),
)
BACKFILL_RULES = BackfillParams(
    start_date=dt.date(2024, 1, 1),
    excluded_contributors=("Riverline Securities",),
    excluded_version_ids=(2000010929, 2000015481, 2000042319),
    n=200,
)
DAILY_QUOTA = 400
# The run whose stored reports the notification figures describe, and the countries it requested.
RUN_START = dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
RUN_END = dt.datetime(2025, 6, 30, 12, 34, 56, 600000, tzinfo=dt.timezone.utc)
# When that run's daily load had ended and its backfill began.
BACKFILL_START = dt.datetime(2025, 6, 24, tzinfo=dt.timezone.utc)
RUN_COUNTRIES = tuple(c for c in COUNTRIES if c != "Philippines")
LOADED_AT = dt.datetime(2025, 7, 1, 9, 0, 0, tzinfo=dt.timezone.utc)
BASE_URL = "https://research.example.com"
WATCH_LIST = "India Investible"
# A daily run's date window with the default two-day lookback.
WINDOW_AS_OF = dt.date(2025, 3, 31)
SERIES_FROM, SERIES_TO = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
TOP_K = 5
SEARCH_COMPANY = ("Meridian Continental Holdings", 300000000, "India")
EXPORT_COUNTRIES = ("India", "Thailand", "South Korea", "Hong Kong", "Vietnam")


def _t(spark: SparkSession, folder: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, folder)


def _typed(t: Tables) -> DataFrame:
    return records.typed_rows(t.listing, LISTING_RUN.as_of)


# -- scans and column jobs ------------------------------------------------------------
def grid_extract(spark, folder):
    """Raw cells and first links of every grid row on pages that hold results."""
    return pages.grid_extract(_t(spark, folder).result_pages)


def page_status(spark, folder):
    """Each captured page classified as results, an explicit empty result, or unreadable."""
    return pages.page_status(_t(spark, folder).result_pages)


def scope_audit(spark, folder):
    """Each page's search-scope header compared with the country that was searched."""
    return pages.scope_audit(_t(spark, folder).result_pages)


def page_quarantine(spark, folder):
    """Pages a load sets aside (unreadable, wrong scope, repeated capture), written aside with their html."""
    t = _t(spark, folder)
    out = pages.page_quarantine(t.result_pages)
    aside = new_run_dir(spark, "page-quarantine")
    out.join(t.result_pages.select("page_id", "html"), "page_id").write.parquet(aside)
    return spark.read.parquet(aside).select("page_id", "run_id", "country", "page_no", "reason")


def warehouse_scan(spark, folder):
    """The loaded-reports table read with its declared schema."""
    t = _t(spark, folder)
    return warehouse.warehouse_scan(spark, t.path("reports"), t.reports.schema)


def payload_scan(spark, folder):
    """Landed files with an allowed extension, with their version id, size and bytes."""
    return pl.payload_scan(_t(spark, folder).payloads)


def archive_expand(spark, folder):
    """One row per file inside each ZIP bundle, by base name, with its bytes."""
    return archives.archive_expand(_t(spark, folder).bundles)


def report_project(spark, folder):
    """Every grid row typed as a report record."""
    return records.report_project(_t(spark, folder).listing, LISTING_RUN.as_of)


def company_reports(spark, folder):
    """All records of one company search, with the caller's company id and country."""
    text, company_id, country = SEARCH_COMPANY
    return records.company_reports(
        _t(spark, folder).listing, text, company_id, country, LISTING_RUN.as_of, LISTING_RUN.blocked_contributors
    )


def company_project(spark, folder):
    """Four company-master columns, listing country named country."""
    return filters.company_project(_t(spark, folder).company_info)


def url_ids(spark, folder):
    """Company and version ids read from each row's links."""
    return records.url_ids(_t(spark, folder).listing)


def absolute_urls(spark, folder):
    """Full portal links made from each row's relative links."""
    return records.absolute_urls(_t(spark, folder).listing, BASE_URL)


def publish_dates(spark, folder):
    """Each row's publication date, or the run date when the cell does not parse."""
    return records.publish_dates(_t(spark, folder).listing, LISTING_RUN.as_of)


def clean_cells(spark, folder):
    """Grid-row text cells without leading or trailing white space."""
    return records.clean_cells(_t(spark, folder).listing)


def object_keys(spark, folder):
    """Catalog rows with the object key that replaces the download link."""
    return records.object_keys(_t(spark, folder).report_catalog)


def safe_titles(spark, folder):
    """Catalog headlines made safe as file names."""
    return records.safe_titles(_t(spark, folder).report_catalog)


def payload_names(spark, folder):
    """Name parts, version id and intended name of every landed file."""
    return pl.payload_names(_t(spark, folder).payloads)


# -- filters ----------------------------------------------------------------------------
def date_window(spark, folder):
    """Records published in the two days up to the run date."""
    t = _t(spark, folder)
    return filters.date_window(records.report_project(t.listing, WINDOW_AS_OF), WINDOW_AS_OF, 2)


def search_scope(spark, folder):
    """Grid rows of a few searched countries."""
    return filters.search_scope(_t(spark, folder).listing, ("India", "Thailand", "South Korea"))


def exclude_contributors(spark, folder):
    """Grid rows not from the blocked broker."""
    return filters.exclude_contributors(_t(spark, folder).listing, LISTING_RUN.blocked_contributors)


def pdf_links_only(spark, folder):
    """Grid rows whose document link is a PDF link."""
    return filters.pdf_links_only(_t(spark, folder).listing)


def valid_page_count(spark, folder):
    """Grid rows with a page count of at least one, plus that count."""
    return filters.valid_page_count(_t(spark, folder).listing)


def non_company_rows(spark, folder):
    """Positions of unblocked rows that name no single company."""
    return filters.non_company_rows(_t(spark, folder).listing, LISTING_RUN.blocked_contributors)


def backfill_eligible(spark, folder):
    """Catalog rows the backfill may consider."""
    r = BACKFILL_RULES
    return filters.backfill_eligible(
        _t(spark, folder).report_catalog, r.start_date, r.excluded_contributors, r.excluded_version_ids
    )


def active_companies(spark, folder):
    """Priced, non-financial companies without a placeholder ticker."""
    return filters.active_companies(_t(spark, folder).company_info)


def companies_in_countries(spark, folder):
    """Companies listed in a few countries, written as CSV and read back."""
    t = _t(spark, folder)
    return export.company_universe_export(
        spark, t.company_info, EXPORT_COUNTRIES, new_run_dir(spark, "companies-in-countries") + "/companies.csv"
    )


def company_universe_export(spark, folder):
    """The company export for the search setup, written as CSV and read back."""
    t = _t(spark, folder)
    return export.company_universe_export(
        spark, t.company_info, EXPORT_COUNTRIES, new_run_dir(spark, "company-universe") + "/universe.csv"
    )


def payload_route(spark, folder):
    """What happens to each catalog report's landed files: ready, conversion, rejected or missing."""
    t = _t(spark, folder)
    return pl.payload_route(t.report_catalog, t.payloads)


# -- joins ------------------------------------------------------------------------------
def universe_gate(spark, folder):
    """Records whose company is covered in the searched country, or that name no single company."""
    t = _t(spark, folder)
    return universe.universe_gate(records.report_project(t.listing, LISTING_RUN.as_of), t.company_map, t.company_info)


def country_universe(spark, folder):
    """Ticker and portal id of India's active, mapped companies."""
    t = _t(spark, folder)
    return universe.country_universe(t.company_info, t.company_map, "India")


def global_universe(spark, folder):
    """Portal id and own key of every active, mapped company."""
    t = _t(spark, folder)
    return universe.global_universe(t.company_info, t.company_map)


def watchlist_filter(spark, folder):
    """Records about companies on the India watch list."""
    t = _t(spark, folder)
    return universe.watchlist_filter(records.report_project(t.listing, LISTING_RUN.as_of), t.watchlist, WATCH_LIST)


def new_reports(spark, folder):
    """Records whose (country, version_id) is not loaded yet."""
    t = _t(spark, folder)
    return reconcile.new_reports(records.report_project(t.listing, LISTING_RUN.as_of), t.reports)


def _missing(t: Tables) -> DataFrame:
    r = BACKFILL_RULES
    return reconcile.missing_reports(
        t.report_catalog, t.reports, t.company_map, t.company_info,
        r.start_date, r.excluded_contributors, r.excluded_version_ids,
    )


def missing_reports(spark, folder):
    """Catalog reports the target lacks that the backfill may fetch."""
    return _missing(_t(spark, folder))


def attach_payloads(spark, folder):
    """Each catalog report's chosen landed file, or missing."""
    t = _t(spark, folder)
    return pl.attach_payloads(t.report_catalog, t.payloads)


def drop_html_reports(spark, folder):
    """Catalog rows whose download never landed as an HTML page."""
    t = _t(spark, folder)
    return pl.drop_html_reports(t.report_catalog, t.payloads)


def track_cleanup_candidates(spark, folder):
    """Tracked ids outside the active universe, deleted from a working copy of the tracking table."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "track-cleanup")
    found = universe.track_cleanup_candidates(t.company_track, t.company_map, t.company_info)
    found.write.parquet(f"{run}/candidates")
    candidates = spark.read.schema(found.schema).parquet(f"{run}/candidates")
    tracking_copy(spark, t, run).delete(candidates, "company_id")
    return candidates


# -- aggregates, windows, top-k ------------------------------------------------------------
def country_counts(spark, folder):
    """Reports that the sample run's daily load stored per requested country, plus the backfill's."""
    return metrics.country_counts(spark, _t(spark, folder).reports, RUN_COUNTRIES, RUN_START, RUN_END, BACKFILL_START)


def country_share(spark, folder):
    """Each country's share of the reports stored in the sample run."""
    return metrics.country_share(spark, _t(spark, folder).reports, RUN_COUNTRIES, RUN_START, RUN_END, BACKFILL_START)


def run_report(spark, folder):
    """Per-country counts, shares, total and status for the run notification, written with the elapsed time."""
    figures = new_run_dir(spark, "run-report")
    metrics.run_report(spark, _t(spark, folder).reports, RUN_COUNTRIES, RUN_START, RUN_END).write.parquet(figures)
    return spark.read.parquet(figures).select("country", "n", "total", "share_pct", "status")


def run_summary(spark, folder):
    """Total stored, elapsed time and status of the sample run."""
    return metrics.run_summary(_t(spark, folder).reports, RUN_START, RUN_END)


def backfill_quota(spark, folder):
    """Backfill downloads left after the sample run's daily load."""
    return metrics.backfill_quota(_t(spark, folder).reports, DAILY_QUOTA, RUN_START, RUN_END)


def until_first_seen(spark, folder):
    """Per capture run, the candidates listed before the first report already held."""
    t = _t(spark, folder)
    return reconcile.until_first_seen(_stop_candidates(t), t.reports)


def _stop_candidates(t: Tables) -> DataFrame:
    typed = records.typed_rows(t.listing.dropDuplicates(["page_id", "row_idx"]), LISTING_RUN.as_of)
    return reconcile.stop_candidates(
        typed, t.company_map, t.company_info, LISTING_RUN.blocked_contributors, LISTING_RUN.pdf_marker
    )


def backfill_batch(spark, folder):
    """The first reports the backfill would fetch, in its fixed order."""
    return reconcile.backfill_batch(_missing(_t(spark, folder)), BACKFILL_RULES.n)


def report_sightings(spark, folder):
    """One row per report key with its first and last capture."""
    return activity.report_sightings(_typed(_t(spark, folder))).drop("date_defaulted")


def late_reports(spark, folder):
    """Reports first captured more than two days after publication."""
    return activity.late_reports(activity.report_sightings(_typed(_t(spark, folder))), 2)


def capture_lag_quantiles(spark, folder):
    """Approximate median and 95th percentile of capture lag per country."""
    return activity.capture_lag_quantiles(activity.report_sightings(_typed(_t(spark, folder))))


def catalog_reconcile(spark, folder):
    """Every (country, version_id) of catalog or target, with its side and field agreement."""
    t = _t(spark, folder)
    return reconcile.catalog_reconcile(t.report_catalog, t.reports)


def duplicate_report_keys(spark, folder):
    """Keys the target holds more than once."""
    return reconcile.duplicate_report_keys(_t(spark, folder).reports)


def crosswalk_audit(spark, folder):
    """Faults of the id crosswalk per (company_key, company_id) pair."""
    t = _t(spark, folder)
    return graph.crosswalk_audit(t.company_map, t.company_info)


def crosswalk_components(spark, folder):
    """Clusters of own keys and portal ids linked by the crosswalk."""
    return graph.crosswalk_components(_t(spark, folder).company_map)


def coverage_gaps_by_company(spark, folder):
    """Missing reports per country and company."""
    return reconcile.coverage_gaps_by_company(_missing(_t(spark, folder)))


def contributor_activity(spark, folder):
    """Catalog reports and companies per broker, country and month."""
    return activity.contributor_activity(_t(spark, folder).report_catalog)


def daily_report_counts(spark, folder):
    """A gap-free daily series of catalog reports per country with a running total."""
    return activity.daily_report_counts(_t(spark, folder).report_catalog, SERIES_FROM, SERIES_TO)


def top_contributors(spark, folder):
    """The five brokers with most loaded reports per country."""
    return activity.top_contributors(_t(spark, folder).reports, TOP_K)


def approx_distinct_companies(spark, folder):
    """Sketch-estimated companies and exact reports per country and month."""
    return activity.approx_distinct_companies(_t(spark, folder).report_catalog)


def duplicate_payloads(spark, folder):
    """Landed files whose bytes are identical."""
    return pl.duplicate_payloads(_t(spark, folder).payloads)


def version_country_conflicts(spark, folder):
    """Version ids the catalog lists under more than one country."""
    return reconcile.version_country_conflicts(_t(spark, folder).report_catalog)


def ingest_rejections(spark, folder):
    """Grid rows a load does not accept, with the first rule failed, written to a quarantine table."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "ingest-rejections")
    result = load.listing_ingest(
        spark, t.listing, t.company_map, t.company_info, t.payloads, working_copy(spark, t, run),
        ObjectStore(f"{run}/store"), LISTING_RUN, f"{run}/work", LOADED_AT, requested_only=False,
    )
    out = result.rejected.select("page_id", "row_idx", "country", "version_id", "reason")
    out.write.parquet(f"{run}/quarantine")
    return spark.read.schema(out.schema).parquet(f"{run}/quarantine")


# -- jobs with effects --------------------------------------------------------------------
def working_copy(spark: SparkSession, t: Tables, run_dir: str) -> KeyedTable:
    """The target table copied into the run's folder, so the input stays untouched."""
    return load.report_target(spark, f"{run_dir}/reports").create(t.reports)


def daily_ingest(spark, folder):
    """The daily load from captured pages, on a working copy of the target; returns the stored rows."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "daily-ingest")
    result = load.daily_ingest(
        spark, t.result_pages, t.company_map, t.company_info, t.payloads,
        working_copy(spark, t, run), ObjectStore(f"{run}/store"), PAGES_RUN, f"{run}/work", LOADED_AT,
    )
    return result.accepted.select(*ACCEPTED_COLUMNS)


def listing_ingest(spark, folder):
    """The daily load from grid rows, on a working copy of the target; returns the stored rows."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "listing-ingest")
    result = load.listing_ingest(
        spark, t.listing, t.company_map, t.company_info, t.payloads,
        working_copy(spark, t, run), ObjectStore(f"{run}/store"), LISTING_RUN, f"{run}/work", LOADED_AT,
    )
    return result.accepted.select(*ACCEPTED_COLUMNS)


def backfill(spark, folder):
    """The backfill on a working copy of the target; returns the reports it stored."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "backfill")
    return bf.backfill(
        spark, t.report_catalog, t.company_map, t.company_info, t.payloads, working_copy(spark, t, run),
        ObjectStore(f"{run}/store"), BACKFILL_RULES, f"{run}/work", LOADED_AT,
    ).stored


def full_run(spark, folder):
    """Daily load, backfill with the remaining quota and per-country counts, on a working copy."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "full-run")
    return bf.full_run(
        spark, t.result_pages, t.report_catalog, t.company_map, t.company_info, t.payloads,
        working_copy(spark, t, run), ObjectStore(f"{run}/store"), PAGES_RUN, BACKFILL_RULES,
        DAILY_QUOTA, f"{run}/work", LOADED_AT,
    ).counts


def object_put(spark, folder):
    """Every loaded report's PDF written to a fresh store under its key."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "object-put")
    docs = report_documents(t)
    puts = ObjectStore(f"{run}/store").put(docs)
    puts.write.parquet(f"{run}/puts")
    return spark.read.parquet(f"{run}/puts").select("object_key", "length", "status")


def report_documents(t: Tables) -> DataFrame:
    """(object_key, content): each loaded report's PDF, the latest landed copy by modification time, then path."""
    files = pl.report_files(t.payloads).filter(F.col("extension") == "pdf")
    chosen = files.groupBy("version_id").agg(F.max(F.struct("modificationTime", "path")).alias("_f")).select(
        "version_id", F.col("_f.path").alias("path")
    )
    keyed = (
        t.reports.select("version_id", "object_key").dropna().join(chosen, "version_id")
        .groupBy("object_key").agg(F.max("path").alias("path"))
    )
    return keyed.join(t.payloads.select("path", "content"), "path").select("object_key", "content")


def archive_ingest(spark, folder):
    """Bundled PDFs of catalog reports filed under their keys without replacing stored ones."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "archive-ingest")
    return archive.archive_ingest(spark, t.bundles, t.report_catalog, t.payloads, ObjectStore(f"{run}/store"), f"{run}/work")


def tracking_copy(spark: SparkSession, t: Tables, run_dir: str) -> KeyedTable:
    """The tracking table copied into the run's folder, divided by ranges of company ids."""
    track = KeyedTable(
        spark, f"{run_dir}/company_track", COMPANY_TRACK, keys=("company_id",), bucket_of="company_id",
        bucket_mode="range", bucket_width=10_000,
    )
    return track.create(t.company_track)


def company_delete(spark, folder):
    """The tracking table after deleting the companies that left the active universe."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "company-delete")
    track = tracking_copy(spark, t, run)
    ids = universe.track_cleanup_candidates(t.company_track, t.company_map, t.company_info).select("company_id")
    track.delete(ids, "company_id")
    return track.read()


# -- further reports on the same tables ------------------------------------------------------
def ingest_funnel(spark, folder):
    """How many grid rows each load rule removed, per country and capture day."""
    t = _t(spark, folder)
    typed = records.typed_rows(load.listing_rows(t.listing, LISTING_RUN, requested_only=False), LISTING_RUN.as_of)
    evaluated = load.evaluate(typed, t.company_map, t.company_info, t.reports, t.payloads, LISTING_RUN)
    return activity.ingest_funnel(evaluated)


def payload_landing_lag(spark, folder):
    """Days from publication to the first landed file, per country and broker."""
    t = _t(spark, folder)
    return activity.payload_landing_lag(t.report_catalog, pl.report_files(t.payloads))


def watchlist_coverage(spark, folder):
    """Share of each saved list's companies with a loaded report, per publication month."""
    t = _t(spark, folder)
    return universe.watchlist_coverage(t.watchlist, t.reports)


def repair_duplicate_keys(spark, folder):
    """The target with each repeated key reduced to its latest copy (on a working copy)."""
    from dossier.plans.repair import repair_duplicate_keys as repair

    t = _t(spark, folder)
    run = new_run_dir(spark, "repair-duplicate-keys")
    return repair(working_copy(spark, t, run))


def broker_format_mix(spark, folder):
    """Per broker, the share of listed document links by format type."""
    return activity.broker_format_mix(_t(spark, folder).listing)


def report_revisions(spark, folder):
    """Fields that an upsert from the catalog would change in the target, with both values."""
    t = _t(spark, folder)
    return reconcile.report_revisions(t.report_catalog, t.reports)


def captured_rows(t: Tables) -> DataFrame:
    """Typed grid rows of both kinds of capture, numbered by ``source``."""
    from_pages = pages.grid_rows(pages.parse_pages(t.result_pages).filter(pages.scope_ok_column()))
    rows = [
        records.typed_rows(found, PAGES_RUN.as_of).withColumn("source", F.lit(number))
        for number, found in enumerate([t.listing, from_pages])
    ]
    return rows[0].unionByName(rows[1])


def landing_gaps(spark, folder):
    """Accepted reports, from grid rows and result pages, whose document has not landed."""
    t = _t(spark, folder)
    return reconcile.landing_gaps(
        captured_rows(t), t.reports, t.payloads, t.company_map, t.company_info,
        blocked_contributors=LISTING_RUN.blocked_contributors,
    )


def broker_coverage_spells(spark, folder):
    """Periods in which each broker kept publishing on a company, with pauses of up to 180 days."""
    return coverage.broker_coverage_spells(_t(spark, folder).report_catalog, 180)


def crosswalk_suggestions(spark, folder):
    """Listed companies that the crosswalk lacks, with the one company their name fits."""
    t = _t(spark, folder)
    return graph.crosswalk_suggestions(t.listing, t.company_map, t.company_info)


def capture_gaps(spark, folder):
    """Result pages that a search run should hold but has no usable capture of."""
    return pages.capture_gaps(_t(spark, folder).result_pages)


def tracked_company_load(spark, folder):
    """Every listed report of the tracked companies, loaded on working copies of target and tracking table."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "tracked-company-load")
    return tracked.tracked_company_load(
        t.listing, t.company_map, t.company_info, t.payloads, tracking_copy(spark, t, run), working_copy(spark, t, run),
        ObjectStore(f"{run}/store"), LISTING_RUN.as_of, f"{run}/work", LOADED_AT, LISTING_RUN.blocked_contributors,
    )


def catalog_refresh(spark, folder):
    """A working copy of the catalog after folding in all captured search results."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "catalog-refresh")
    table = catalog.catalog_table(spark, f"{run}/catalog").create(t.report_catalog)
    params = LoadParams(as_of=PAGES_RUN.as_of)
    return catalog.catalog_refresh(spark, t.listing, t.result_pages, table, params, f"{run}/work").select(
        "country", "version_id", "contributor", "analyst", "date_published", "company_id", "headline", "report_type",
        "pages", "doc_href",
    )


def backfill_allocation(spark, folder):
    """The backfill's slots, dealt to the countries in turn."""
    return reconcile.backfill_allocation(_missing(_t(spark, folder)), BACKFILL_RULES.n)


def new_when_captured(spark, folder):
    """Whether each captured row's report was already loaded at that moment, and in which copy."""
    t = _t(spark, folder)
    return sightings.new_when_captured(t.listing, t.reports)


def report_cube(spark, folder):
    """Loaded reports by country, broker and month with every subtotal."""
    return coverage.report_cube(_t(spark, folder).reports)


def broker_shortlist(spark, folder):
    """The few brokers that together cover 90 percent of all covered companies."""
    t = _t(spark, folder)
    return coverage.broker_shortlist(t.report_catalog, t.company_map, t.company_info, 90)


def stop_rule_losses(spark, folder):
    """Reports that no past run would have loaded, had each stopped at the first one already loaded."""
    t = _t(spark, folder)
    runs = t.listing.groupBy("country", "run_id").agg(F.min("captured_at").alias("started"))
    return reconcile.stop_rule_losses(_stop_candidates(t), runs, t.report_catalog)


def initial_load(spark, folder):
    """An empty target filled from all captures, the catalog, landed files and bundles."""
    t = _t(spark, folder)
    run = new_run_dir(spark, "initial-load")
    return initial.initial_load(
        spark, captured_rows(t), t.report_catalog, t.company_map, t.company_info, t.payloads, t.bundles,
        load.report_target(spark, f"{run}/reports"), ObjectStore(f"{run}/store"), BACKFILL_RULES, f"{run}/work",
        LOADED_AT, LISTING_RUN.blocked_contributors,
    ).select(
        "country", "version_id", "contributor", "analyst", "date_published", "company_id", "headline", "report_type",
        "pages", "object_key", "document",
    )
