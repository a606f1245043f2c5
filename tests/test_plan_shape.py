"""The physical plans: Python only where it must run, filters and column pruning at the scan."""

import contextlib
import io
import os
import re

import pytest

from dossier import jobs

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
JVM_ONLY = [
    "missing_reports", "backfill_batch", "universe_gate", "new_reports", "until_first_seen", "report_project",
    "catalog_reconcile", "attach_payloads", "report_sightings", "contributor_activity", "daily_report_counts",
    "top_contributors", "page_status", "payload_route", "coverage_gaps_by_company",
    "crosswalk_audit", "duplicate_payloads", "url_ids", "publish_dates", "clean_cells",
    "watchlist_coverage", "payload_landing_lag", "version_country_conflicts", "duplicate_report_keys",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_jvm_jobs(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_page_parsing_is_one_arrow_pass(spark, data_root):
    plan = plan_of(jobs.grid_extract(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, flags=re.M)) == 1


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = plan_of(jobs.search_scope(spark, folder))
    assert "PushedFilters: [In(country, [India,South Korea,Thailand])]" in plan
    pruned = plan_of(jobs.company_project(spark, folder))
    assert "ReadSchema: struct<company_key:bigint,bbg_code:string,isin:string,listing_country:string>" in pruned
    eligible = plan_of(jobs.backfill_eligible(spark, folder))
    assert "GreaterThanOrEqual(date_published" in eligible


def test_document_bytes_are_never_broadcast(spark, data_root):
    from dossier.sources.tables import Tables

    text = plan_of(jobs.report_documents(Tables(spark, os.path.join(data_root, "sf0.01"))))
    details = text.split("\n\n")
    for block in details:
        if "BroadcastExchange" in block.split("\n")[0]:
            assert "content" not in block, block
