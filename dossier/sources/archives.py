"""ZIP bundles of documents expanded into one row per member.

Each bundle is opened from its bytes inside ``mapInArrow`` with the
standard library's ``zipfile``.  Member paths are data, never output
paths: only the base name is kept, ``__MACOSX/`` entries and paths with
``..`` are skipped, and a member that is larger than the cap or damaged is
listed without its bytes.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Largest member inflated into memory.
MAX_MEMBER_BYTES = 256 * 1024 * 1024
# Members are returned in batches of about this size, so a bundle may hold any number of them.
BATCH_BYTES = 64 * 1024 * 1024

MEMBERS = T.StructType([
    T.StructField("bundle_path", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def usable_member(member_path: str) -> bool:
    """Files outside ``__MACOSX/`` whose path has no ``..``."""
    if member_path.endswith("/"):
        return False
    if member_path.startswith("__MACOSX/") or "/__MACOSX/" in member_path:
        return False
    return ".." not in member_path


def _read_capped(archive: zipfile.ZipFile, info: zipfile.ZipInfo, cap: int) -> bytes | None:
    try:
        with archive.open(info) as member:
            data = member.read(cap + 1)
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
        return None
    return None if len(data) > cap else data


def _open(blob: bytes | None) -> zipfile.ZipFile | None:
    try:
        return None if blob is None else zipfile.ZipFile(io.BytesIO(blob))
    except zipfile.BadZipFile:
        return None


def _bundles(batches):
    for batch in batches:
        for path, blob in zip(batch["path"], batch["content"]):
            yield path.as_py(), blob.as_py()


def _expand(cap: int, batch_bytes: int):
    def members(batches):
        for path, blob in _bundles(batches):
            if (archive := _open(blob)) is None:
                continue
            with archive:
                for info in archive.infolist():
                    if info.is_dir() or not usable_member(info.filename):
                        continue
                    data = _read_capped(archive, info, cap) if info.file_size <= cap else None
                    length = len(data) if data is not None else info.file_size
                    yield path, info.filename, info.filename.rsplit("/", 1)[-1], length, data

    def batch_of(rows):
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=MEMBERS.fieldNames())

    def run(batches):
        rows, size = [], 0
        for row in members(batches):
            rows.append(row)
            size += len(row[-1] or b"")
            if size >= batch_bytes:
                yield batch_of(rows)
                rows, size = [], 0
        yield batch_of(rows)

    return run


def archive_expand(
    bundles: DataFrame, max_member_bytes: int = MAX_MEMBER_BYTES, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """One row per file member of each bundle: bundle path, member path, base name, size, bytes.

    Bundles that cannot be opened have no rows here; see ``unreadable_bundles``.
    """
    return bundles.select("path", "content").mapInArrow(_expand(max_member_bytes, batch_bytes), MEMBERS)


def unreadable_bundles(bundles: DataFrame) -> DataFrame:
    """(bundle_path, reason) of each bundle that cannot be opened: ``no_content`` or ``not_a_zip_file``."""

    def run(batches):
        found = [
            (path, "no_content" if blob is None else "not_a_zip_file")
            for path, blob in _bundles(batches) if _open(blob) is None
        ]
        columns = zip(*found) if found else [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["bundle_path", "reason"])

    return bundles.select("path", "content").mapInArrow(run, "bundle_path string, reason string")
