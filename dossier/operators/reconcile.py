"""Comparisons of grid rows and the catalog with the loaded target table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.config import DEFAULT_PDF_MARKER
from dossier.functions.dates import utc_date
from dossier.operators.filters import backfill_eligible, not_blocked
from dossier.operators.payloads import report_files
from dossier.operators.universe import passes_gate, with_coverage
from dossier.schemas import CATALOG_COLUMNS
from dossier.session import checkpointed

REPORT_KEY = ["country", "version_id"]
SIGHTING = ["captured_at", "page_no", "row_idx", "page_id", "source"]
RECORD_FIELDS = ["contributor", "analyst", "date_published", "company_id", "headline", "report_type", "pages"]


def loaded_keys(reports: DataFrame) -> DataFrame:
    """Distinct (country, version_id) keys of the target table."""
    return reports.select(*REPORT_KEY).dropna().distinct()


def new_reports(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Records with a version id whose (country, version_id) is not loaded yet."""
    return (
        records.filter(F.col("version_id").isNotNull())
        .join(loaded_keys(reports), REPORT_KEY, "left_anti")
        .select(*records.columns)
    )


def missing_reports(
    catalog: DataFrame,
    reports: DataFrame,
    company_map: DataFrame,
    company_info: DataFrame,
    start_date: dt.date,
    excluded_contributors=(),
    excluded_version_ids=(),
) -> DataFrame:
    """Catalog reports the target lacks that pass the backfill rules and are covered.

    The target is compared on (company_id, version_id).  A row passes
    coverage when its company is -1 or is mapped and listed in the row's
    country; crosswalk duplicates never repeat a row, exact catalog repeats
    appear once, and every country is kept.
    """
    eligible = (
        backfill_eligible(catalog, start_date, excluded_contributors, excluded_version_ids)
        .filter(F.col("company_id").isNotNull())
        .dropDuplicates(list(CATALOG_COLUMNS))
    )
    target = reports.select("company_id", "version_id").dropna().distinct()
    absent = eligible.join(target, ["company_id", "version_id"], "left_anti")
    return with_coverage(absent, company_map, company_info).filter(passes_gate()).select(*CATALOG_COLUMNS)


def backfill_order() -> list:
    """Newest first, then version id, country, company id and headline (nulls last)."""
    return [
        F.col("date_published").desc_nulls_last(),
        F.col("version_id").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("company_id").asc_nulls_last(),
        F.col("headline").asc_nulls_last(),
    ]


def backfill_batch(missing: DataFrame, n: int) -> DataFrame:
    """The first ``n`` missing reports in a fixed total order (a top-k, not a sort)."""
    if n <= 0:
        return missing.limit(0)
    return missing.orderBy(*backfill_order()).limit(n)


def backfill_allocation(missing: DataFrame, n: int) -> DataFrame:
    """The backfill's ``n`` slots, dealt to the countries in turn, and the report for each.

    Every round gives one slot to each country that has gaps left.  No country
    can use more than ``n`` slots, so only its first ``n`` gaps are ranked, and
    the slots are numbered over at most ``n`` rows.
    """
    first = F.min(F.struct(
        (-F.unix_date("date_published")).alias("newest"), F.isnull("company_id").alias("no_company"), "company_id",
        F.isnull("headline").alias("no_headline"), "headline", "date_published",
    ))
    gaps = checkpointed(missing.dropna(subset=REPORT_KEY).groupBy(*REPORT_KEY).agg(first.alias("_gap")).select(
        *REPORT_KEY, "_gap.company_id", "_gap.date_published", "_gap.headline"
    ))
    totals = gaps.groupBy("country").agg(F.count(F.lit(1)).alias("country_gaps"))
    turn = Window.partitionBy("country").orderBy(*backfill_order())
    ranked = gaps.withColumn("round", F.row_number().over(turn).cast("bigint")).filter(F.col("round") <= max(n, 0))
    dealt = ranked.orderBy("round", *backfill_order()).limit(max(n, 0))
    slot = F.row_number().over(Window.orderBy("round", *backfill_order())).cast("bigint")
    return dealt.join(totals, "country").select(
        slot.alias("slot"), "round", "country", "version_id", "company_id", "date_published", "country_gaps"
    )


def stop_candidates(
    typed: DataFrame, company_map: DataFrame, company_info: DataFrame, blocked=(), marker: str = DEFAULT_PDF_MARKER
) -> DataFrame:
    """Rows able to stop a run's scan: allowed broker, covered, PDF, pages >= 1, version id."""
    rows = typed.filter(
        not_blocked("contributor", blocked)
        & F.col("doc_href").contains(marker)
        & (F.col("pages") >= 1)
        & F.col("version_id").isNotNull()
    )
    return with_coverage(rows, company_map, company_info).filter(passes_gate()).select(*rows.columns)


def until_first_seen(candidates: DataFrame, reports: DataFrame) -> DataFrame:
    """Per capture run, the candidates listed before the first already-known report.

    A candidate is known when its key is loaded or appeared earlier in the
    same run.  The stop position of each run is a grouped minimum (partial
    aggregation, one small row per run) joined back, so even a run holding
    a large share of all rows is never gathered into one task.  The stops
    side is derived here, so adaptive execution decides from its measured
    size whether to broadcast it.  The narrow candidate rows are
    checkpointed once (eagerly) so the three uses share one computation.
    """
    known = loaded_keys(reports).withColumn("_loaded", F.lit(True))
    pos = F.struct("page_no", "row_idx")
    rows = (
        candidates.join(known, REPORT_KEY, "left")
        .withColumn("_pos", pos)
        .select("run_id", "page_id", "page_no", "row_idx", "country", "version_id", "company_id",
                "date_published", "_loaded", "_pos")
    )
    rows = checkpointed(rows)
    firsts = rows.groupBy("run_id", *REPORT_KEY).agg(F.min("_pos").alias("_first_of_key"))
    flagged = rows.join(firsts, ["run_id", *REPORT_KEY]).withColumn(
        "_seen", F.col("_loaded").isNotNull() | (F.col("_first_of_key") != F.col("_pos"))
    )
    stops = flagged.filter("_seen").groupBy("run_id").agg(F.min("_pos").alias("_stop"))
    return (
        flagged.join(stops, "run_id", "left")
        .filter(F.col("_stop").isNull() | (F.col("_pos") < F.col("_stop")))
        .select("run_id", "page_id", "page_no", "row_idx", "country", "version_id", "company_id", "date_published")
    )


def stop_rule_losses(candidates: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reports that no run loads when each stops at the first one already loaded.

    ``candidates`` are typed rows able to stop a run, and ``runs`` has the
    first capture of each (country, run_id), by which a country's runs follow
    one another.  What a run loads depends on the runs before it.  Instead of
    replaying them one by one, all stops are guessed and corrected together:
    each step settles at least the next run of every country, usually far
    more, and the stops are right once a step changes none.
    """
    run = ["country", "run_id"]
    place = F.struct("page_no", "row_idx", "page_id").alias("place")
    rows = checkpointed(
        candidates.join(runs, run).select(
            *run, "version_id", place, F.struct("started", "run_id").alias("turn"),
            "captured_at", "company_id", "contributor", "headline",
        ).distinct()
    )
    first_in_run = rows.groupBy(*run, "version_id", "turn").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"))
    repeats = rows.join(first_in_run.filter("n > 1").select(*run, "version_id", F.col("place").alias("_first")), [*run, "version_id"])
    # A second row of a report stops its run at the latest.
    fixed = repeats.filter("place > _first").groupBy(*run).agg(F.min("place").alias("stop"))
    firsts = checkpointed(
        first_in_run.join(fixed, run, "left").filter("stop IS NULL OR place < stop").select(*run, "version_id", "turn", "place")
    )
    stops, before = None, None
    while True:
        loaded = firsts if stops is None else firsts.join(stops, run, "left").filter("stop IS NULL OR place < stop")
        known = loaded.groupBy("country", "version_id").agg(F.min("turn").alias("loaded_in"))
        stops = checkpointed(
            firsts.join(known, ["country", "version_id"]).filter("loaded_in < turn").groupBy(*run).agg(F.min("place").alias("stop"))
        )
        now = stops.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*run, "stop").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    listed = rows.groupBy(*REPORT_KEY).agg(
        F.min(F.struct("captured_at", "place", "company_id", "contributor", "headline")).alias("_first"),
        F.count_distinct("run_id").alias("runs"),
    )
    in_catalog = catalog.select(*REPORT_KEY).dropna().distinct().withColumn("in_catalog", F.lit(True))
    return listed.join(known, REPORT_KEY, "left_anti").join(in_catalog, REPORT_KEY, "left").select(
        *REPORT_KEY, "_first.company_id", "_first.contributor", "_first.headline",
        F.col("_first.captured_at").alias("first_listed"), "runs", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def catalog_reconcile(catalog: DataFrame, reports: DataFrame) -> DataFrame:
    """Every (country, version_id) of either table, which side holds it, and whether fields agree.

    Both tables are unioned and grouped twice: first on the key and all
    compared fields, then on the key.  Each grouping aggregates map-side
    before its shuffle, so many copies of one row never meet in one task.
    """
    cols = REPORT_KEY + RECORD_FIELDS
    both = (
        catalog.select(*cols, F.lit(1).alias("_c"), F.lit(0).alias("_t"))
        .unionByName(reports.select(*cols, F.lit(0).alias("_c"), F.lit(1).alias("_t")))
        .filter(F.col("country").isNotNull() & F.col("version_id").isNotNull())
    )
    per_fields = both.groupBy(*cols).agg(F.sum("_c").alias("_c"), F.sum("_t").alias("_t"))
    per_key = per_fields.groupBy(*REPORT_KEY).agg(
        F.sum("_c").alias("catalog_rows"),
        F.sum("_t").alias("target_rows"),
        F.max((F.col("_c") > 0) & (F.col("_t") > 0)).alias("_same"),
    )
    side = (
        F.when((F.col("catalog_rows") > 0) & (F.col("target_rows") > 0), "both")
        .when(F.col("catalog_rows") > 0, "catalog_only")
        .otherwise("target_only")
    )
    return per_key.select(
        "country", "version_id", side.alias("side"),
        F.when(side == "both", F.col("_same")).alias("same_fields"),
        F.col("catalog_rows").cast("bigint").alias("catalog_rows"),
        F.col("target_rows").cast("bigint").alias("target_rows"),
    )


def coverage_gaps_by_company(missing: DataFrame) -> DataFrame:
    """Missing reports per (country, company_id), with the oldest and newest date."""
    return missing.groupBy("country", "company_id").agg(
        F.count_distinct("version_id").alias("missing"),
        F.min("date_published").alias("oldest"),
        F.max("date_published").alias("newest"),
    )


def version_country_conflicts(catalog: DataFrame) -> DataFrame:
    """Version ids the catalog lists under two or more countries."""
    return (
        catalog.filter(F.col("version_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("version_id")
        .agg(
            F.count_distinct("country").alias("countries"),
            F.min("country").alias("first_country"),
            F.max("country").alias("last_country"),
        )
        .filter(F.col("countries") >= 2)
    )


def duplicate_report_keys(reports: DataFrame) -> DataFrame:
    """Primary keys held more than once in the target table."""
    return (
        reports.filter(F.col("country").isNotNull() & F.col("version_id").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("headline").alias("distinct_headlines"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def report_revisions(catalog: DataFrame, reports: DataFrame) -> DataFrame:
    """Fields in which catalog and target differ for the same key, with both values as text.

    Each side is reduced to one row per key before the join: the dated catalog
    row that an upsert would write, and the latest loaded copy of the target.
    Null and empty text are equal.
    """
    order = ["date_published", "headline", "contributor", "analyst", "company_id", "report_type", "pages"]
    after = catalog.filter(F.col("date_published").isNotNull()).groupBy(*REPORT_KEY).agg(
        F.max(F.struct(*order)).alias("_after")
    )
    current = reports.groupBy(*REPORT_KEY).agg(F.max(F.struct("loaded_at", *order)).alias("_current"))

    def text(side: str, field: str) -> Column:
        return F.nullif(F.col(f"{side}.{field}").cast("string"), F.lit(""))

    fields = F.array(*[
        F.struct(F.lit(f).alias("field"), text("_current", f).alias("current_value"), text("_after", f).alias("value_after"))
        for f in RECORD_FIELDS
    ])
    return (
        current.join(after, REPORT_KEY)
        .select(*REPORT_KEY, F.inline(fields))
        .filter(~F.col("current_value").eqNullSafe(F.col("value_after")))
    )


def landing_gaps(
    rows: DataFrame,
    reports: DataFrame,
    payloads: DataFrame,
    company_map: DataFrame,
    company_info: DataFrame,
    blocked_contributors=(),
    pdf_marker: str = DEFAULT_PDF_MARKER,
    lookback_days: int = 2,
) -> DataFrame:
    """Reports that a daily load would accept but whose document has not landed, one row per key."""
    first = first_accepted(
        new_reports(rows, reports), company_map, company_info, blocked_contributors, pdf_marker, lookback_days
    )
    landed = report_files(payloads).select("version_id").distinct()
    return first.join(landed, "version_id", "left_anti").select(
        "country", "capture_day", "version_id", "company_id", "contributor", "headline", "doc_href"
    )


def first_accepted(
    rows: DataFrame,
    company_map: DataFrame,
    company_info: DataFrame,
    blocked_contributors=(),
    pdf_marker: str = DEFAULT_PDF_MARKER,
    lookback_days: int = 2,
) -> DataFrame:
    """The earliest row of each report that a load on the day of its capture would accept.

    ``rows`` are typed grid rows with a ``source`` number, which decides
    between rows alike in time and place.  ``capture_day`` is the UTC day of
    the capture, and the publication date of rows whose own could not be read.
    """
    day = utc_date("captured_at")
    dated = rows.withColumn("capture_day", day).withColumn(
        "date_published", F.when(F.col("date_defaulted"), day).otherwise(F.col("date_published"))
    )
    wanted = dated.filter(
        F.col("version_id").isNotNull()
        & F.col("date_published").between(F.date_sub("capture_day", lookback_days), F.col("capture_day"))
        & not_blocked("contributor", blocked_contributors)
        & F.col("doc_href").contains(pdf_marker)
        & (F.col("pages") >= 1)
    )
    accepted = with_coverage(wanted, company_map, company_info).filter(passes_gate())
    values = [name for name in rows.columns if name not in (*REPORT_KEY, *SIGHTING)] + ["capture_day"]
    first = accepted.groupBy(*REPORT_KEY).agg(
        F.min(F.struct(*SIGHTING, *values)).alias("_first")
    )
    return first.select(*REPORT_KEY, "_first.*")
