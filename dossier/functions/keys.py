"""Object keys and landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_key(country: Column | str, company_id: Column | str, version_id: Column | str) -> Column:
    """``<country>/<company_id>/<version_id>.pdf``; null if any part is null."""
    return F.concat(
        _col(country), F.lit("/"), _col(company_id).cast("string"), F.lit("/"),
        _col(version_id).cast("string"), F.lit(".pdf"),
    )


def base_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def extension(name: Column | str) -> Column:
    """Text after the last dot, null when there is no dot."""
    c = _col(name)
    return F.when(c.contains("."), F.substring_index(c, ".", -1))


def stem(name: Column | str) -> Column:
    """Text before the last dot; the whole name when there is no dot."""
    c = _col(name)
    return F.when(c.contains("."), F.regexp_extract(c, r"^(.*)\.[^.]*$", 1)).otherwise(c)


def numeric_id(text: Column | str) -> Column:
    """bigint of all-ASCII-digit text, else null."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
