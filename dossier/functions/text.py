"""Text clean-up as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space: tab, newline,
# vertical tab, form feed, carriage return, the separators U+001C to U+001F,
# space, U+0085, no-break space, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Characters removed from headlines to make file names: ASCII space and the
# nine characters Windows forbids in file names.
UNSAFE_TITLE_CHARS = ' <>:"/\\|?*'


def strip_ws(col: Column | str) -> Column:
    """Leading and trailing Unicode white space removed; inner text untouched."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def collapse_ws(col: Column | str) -> Column:
    """Runs of white space as one space, ends stripped."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))


def is_blank(col: Column | str) -> Column:
    """True for null or all-white-space text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == F.lit(""))


def safe_title(col: Column | str) -> Column:
    """Headline with spaces and Windows-forbidden file-name characters removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, UNSAFE_TITLE_CHARS, "")


def digits_to_int(col: Column | str) -> Column:
    """The text as an int when it is one or more ASCII digits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
