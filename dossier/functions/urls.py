"""Portal links: ids in query strings and absolute URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_param(href: Column | str, name: str) -> Column:
    """First non-blank value of query parameter ``name``, percent-decoded.

    The fragment (after the first ``#``) is ignored, names match
    case-sensitively and ``+`` decodes to a space.  Null when absent or
    when the value is not valid percent-encoding.
    """
    c = F.col(href) if isinstance(href, str) else href
    query = F.regexp_extract(c, r"^[^#?]*\?([^#]*)", 1)
    raw = F.regexp_extract(query, r"(?:^|&)" + name + r"=([^&]+)", 1)
    return F.try_url_decode(F.nullif(raw, F.lit("")))


def query_param_id(href: Column | str, name: str) -> Column:
    """First non-blank value of query parameter ``name`` as a bigint.

    A first value that is not an integer gives null rather than a later value.
    """
    return query_param(href, name).try_cast("bigint")


def absolute_url(base_url: str, href: Column | str, suffix: str = "") -> Column:
    """``base_url + href + suffix``; a null href gives null.  No encoding."""
    c = F.col(href) if isinstance(href, str) else href
    return F.concat(F.lit(base_url), c, F.lit(suffix))
