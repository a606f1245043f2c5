"""What survives awkward text, failed writes, damaged files and replays."""

import io
import zipfile

from pyspark.sql import functions as F

from dossier.operators.payloads import file_choice
from dossier.plans.archive import archive_ingest
from dossier.sources.archives import archive_expand
from dossier.sources.csv import csv_overwrite, csv_scan


def test_csv_keeps_text_exactly(spark, scratch):
    # Made-up cells with everything that CSV writers like to change.
    cells = ["  lead", "trail ", "nl\n", "a\nb", "", None, 'say "hi", ok', "\t", "한글"]
    rows = [(i, cell) for i, cell in enumerate(cells)]
    df = spark.createDataFrame(rows, "id int, cell string")
    for encoding in ("UTF-16", "UTF-8"):
        csv_overwrite(df, f"{scratch}/{encoding}", encoding)
        assert sorted(map(tuple, csv_scan(spark, f"{scratch}/{encoding}", df.schema, encoding).collect())) == rows


def test_files_match_by_exact_name(spark):
    rows = [("file:/in/007.pdf", 1), ("file:/in/8.pdf", 1)]
    files = spark.createDataFrame(rows, "path string, length long").withColumn("modificationTime", F.current_timestamp())
    assert [r.version_id for r in file_choice(files).collect()] == [8]


def test_damaged_member_does_not_hide_the_others(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("1.pdf", b"first document")
        archive.writestr("2.pdf", b"second document")
    # Deliberately corrupted: one byte of the first member is changed.
    damaged = bytearray(buffer.getvalue().replace(b"first document", b"fIrst document"))
    df = spark.createDataFrame([("b.zip", damaged)], "path string, content binary")
    found = {r.name: r.content and bytes(r.content) for r in archive_expand(df).collect()}
    assert found == {"1.pdf": None, "2.pdf": b"second document"}
