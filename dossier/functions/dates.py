"""Publication dates from the grid's date cell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dossier.functions.text import collapse_ws

# Abbreviated month, day, four-digit year, hour 1-12, minute, AM/PM, e.g.
# "Mar 05, 2025 09:30 AM".  Spark parses month names and AM/PM ignoring case.
PUBLISHED_PATTERN = "MMM d, yyyy h:m a"


def as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def parsed_publish_date(date_text: Column | str) -> Column:
    """Date of the cell's first line, or null when it does not parse."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    first_line = F.substring_index(c, "\n", 1)
    return F.to_date(F.try_to_timestamp(collapse_ws(first_line), F.lit(PUBLISHED_PATTERN)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
