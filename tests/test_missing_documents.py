"""The stream of missing documents ends with the same rows as one pass over both tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dossier.operators.payloads import report_files
from dossier.operators.reconcile import REPORT_KEY, first_accepted, new_reports
from dossier.operators.records import typed_rows
from dossier.sources.tables import Tables
from dossier.streaming.missing_documents import MissingDocuments


def in_one_pass(t):
    typed = typed_rows(t.listing, dt.date(1970, 1, 1)).withColumn("source", F.lit(0))
    first = first_accepted(new_reports(typed, t.reports), t.company_map, t.company_info).collect()
    files = {}
    for row in report_files(t.payloads).select("version_id", "modificationTime").collect():
        files.setdefault(row.version_id, []).append(row.modificationTime)
    end = min(t.listing.agg(F.max("captured_at")).first()[0], t.payloads.agg(F.max("modificationTime")).first()[0])
    found = set()
    for row in first:
        start = dt.datetime.combine(row.capture_day, dt.time()) - dt.timedelta(days=2)
        deadline = row.captured_at + dt.timedelta(days=2)
        if deadline < end and not any(start <= at <= deadline for at in files.get(row.version_id, [])):
            found.add((row.country, row.version_id, row.company_id, row.contributor, row.headline, row.captured_at, deadline))
    return found


def test_batches_and_restarts_change_nothing(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    expected = in_one_pass(t)
    assert expected
    days = [dt.datetime(2025, 3, 1), dt.datetime(2099, 1, 1)]
    # The files are far ahead of the rows in the first run, and far behind in the second.
    for number, lead in enumerate((1, -1)):
        run = f"{scratch}/{number}"
        for step in range(min(0, -lead), len(days) + max(0, -lead)):
            for df, at, folder, ahead in (
                (t.listing, "captured_at", "listing", 0), (t.payloads.drop("content"), "modificationTime", "files", lead),
            ):
                bounds = [dt.datetime(1990, 1, 1), *days]
                i = step + ahead
                part = df.filter((F.col(at) >= bounds[i]) & (F.col(at) < bounds[i + 1])) if 0 <= i < len(days) else df.limit(0)
                part.write.mode("append").parquet(f"{run}/{folder}")
            stream = MissingDocuments(
                spark, f"{run}/listing", f"{run}/files", f"{run}/state", t.reports, t.company_map, t.company_info
            )
            found = stream.run_available()
        rows = found.collect()
        assert len(rows) == len({(row.country, row.version_id) for row in rows})
        assert {tuple(row) for row in rows} == expected
    assert REPORT_KEY == found.columns[:2]
