"""Keyed table upsert and delete, staging CSV files, the object store and ZIP bundles."""

import datetime as dt
import hashlib
import io
import re
import zipfile

from pyspark.sql import functions as F
from dossier.schemas import COMPANY_TRACK, REPORT_RECORD
from dossier.sources import csv as staging_csv
from dossier.sources.archives import archive_expand
from dossier.sources.keyed_table import KeyedTable

LOADED = dt.datetime(2025, 7, 1)


def report(version_id, country="India", headline="h", date=dt.date(2025, 1, 1)):
    return (version_id, country, "Broker", "", date, 5, headline, "Note", 3, f"{country}/5/{version_id}.pdf", LOADED)


def test_delete_removes_emptied_partitions(spark, scratch):
    rows = [(i, dt.date(2024, 1, 1), "coverage") for i in range(40)] + [(None, dt.date(2024, 1, 1), None)]
    table = KeyedTable(spark, f"{scratch}/track", COMPANY_TRACK, keys=("company_id",), bucket_of="company_id", buckets=4)
    table.create(spark.createDataFrame(rows, COMPANY_TRACK))
    ids = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "company_id bigint")
    table.delete(ids, "company_id")
    table.delete(ids, "company_id")
    left = sorted(r.company_id for r in table.read().collect() if r.company_id is not None)
    assert left == list(range(1, 40, 2))
    assert table.read().filter(F.col("company_id").isNull()).count() == 1
    everything = spark.createDataFrame([(i,) for i in range(40)], "company_id bigint")
    table.delete(everything, "company_id")
    assert table.read().filter(F.col("company_id").isNotNull()).count() == 0
    partitions = {part for path in _files(table.path) for part in path.split("/") if part.startswith("bucket=")}
    assert len(partitions) == 1, "only the partition of the row without an id is left"


def test_utf16_csv_round_trip(spark, scratch):
    # Headlines made up for the test: Korean and Thai text with a quote, comma and line break.
    rows = [
        (1, "South Korea", "Broker", "A", dt.date(2025, 1, 1), 3, '실적 리뷰, "기대 이상"\n둘째 줄', "Note", 2, "k/3/1.pdf"),
        (2, "Thailand", "Broker", "B", dt.date(2025, 1, 2), -1, "ปรับประมาณการ, \"กำไร\"\nปีนี้", "Note", 5, "t/-1/2.pdf"),
    ]
    df = spark.createDataFrame(rows, REPORT_RECORD)
    path = f"{scratch}/staging.csv"
    staging_csv.csv_overwrite(df, path)
    staging_csv.csv_append(df, path)
    back = staging_csv.csv_scan(spark, path).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows * 2)
    staging_csv.csv_overwrite(df.limit(1), path)
    assert staging_csv.csv_scan(spark, path).count() == 1
    assert staging_csv.csv_scan(spark, f"{scratch}/absent.csv").count() == 0


def test_archive_members(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("docs/", b"")
        archive.writestr("docs/100.pdf", b"pdf-100")
        archive.writestr("200.docx", b"docx-200")
        archive.writestr("__MACOSX/docs/._100.pdf", b"meta")
        archive.writestr("../evil.pdf", b"no")
        archive.writestr("other/100.pdf", b"pdf-100-again")
        archive.writestr("big.pdf", b"x" * 50)
    bundles = spark.createDataFrame([("file:/b/1.zip", dt.datetime(2025, 6, 1), 1, buffer.getvalue())],
                                    "path string, modificationTime timestamp, length bigint, content binary")
    got = sorted((r.member_path, r.name, r.length, bytes(r.content) if r.content is not None else None)
                 for r in archive_expand(bundles, max_member_bytes=20).collect())
    assert got == [
        ("200.docx", "200.docx", 8, b"docx-200"),
        ("big.pdf", "big.pdf", 50, None),
        ("docs/100.pdf", "100.pdf", 7, b"pdf-100"),
        ("other/100.pdf", "100.pdf", 13, b"pdf-100-again"),
    ]


def test_unpartitioned_table_and_delete_by_another_column(spark, scratch):
    rows = [(i, dt.date(2024, 1, 1 + i % 3), f"s{i % 2}") for i in range(10)]
    plain = KeyedTable(spark, f"{scratch}/plain", COMPANY_TRACK, keys=("company_id",))
    plain.create(spark.createDataFrame(rows, COMPANY_TRACK))
    plain.upsert(spark.createDataFrame([(3, dt.date(2025, 1, 1), "new"), (11, dt.date(2025, 1, 1), "new")], COMPANY_TRACK))
    got = {r.company_id: r.source for r in plain.read().collect()}
    assert len(got) == 11 and got[3] == "new" and got[11] == "new"
    plain.delete(spark.createDataFrame([(3,), (4,)], "company_id bigint"), "company_id")
    assert sorted(r.company_id for r in plain.read().collect()) == [0, 1, 2, 5, 6, 7, 8, 9, 11]
    bucketed = KeyedTable(spark, f"{scratch}/bucketed", COMPANY_TRACK, keys=("company_id",), bucket_of="company_id", buckets=4)
    bucketed.create(spark.createDataFrame(rows, COMPANY_TRACK))
    bucketed.delete(spark.createDataFrame([("s0",)], "source string"), "source")
    assert sorted(r.company_id for r in bucketed.read().collect()) == [1, 3, 5, 7, 9]


def _files(path: str) -> dict:
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    found = {}
    for folder, _, names in os.walk(local):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(folder, name)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_bundle_members_come_in_bounded_batches_and_bad_bundles_have_a_reason(spark):
    from dossier.schemas import BINARY_FILES
    from dossier.sources.archives import unreadable_bundles

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i in range(30):
            archive.writestr(f"{i}.pdf", bytes([i]) * 1000)
    rows = [("a.zip", LOADED, 1, buffer.getvalue()), ("b.zip", LOADED, 1, b"not a bundle"), ("c.zip", LOADED, 1, None)]
    bundles = spark.createDataFrame(rows, BINARY_FILES)
    found = {r.name: bytes(r.content) for r in archive_expand(bundles, batch_bytes=2500).collect()}
    assert found == {f"{i}.pdf": bytes([i]) * 1000 for i in range(30)}
    assert {tuple(r) for r in unreadable_bundles(bundles).collect()} == {("b.zip", "not_a_zip_file"), ("c.zip", "no_content")}
