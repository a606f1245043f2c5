"""Spark column functions against Python's own parsers on generated inputs."""

import datetime as dt
from urllib.parse import parse_qs, urlsplit

from hypothesis import given, settings
from hypothesis import strategies as st

from dossier.functions.dates import parsed_publish_date
from dossier.functions.text import UNICODE_WHITESPACE
from dossier.functions.urls import query_param_id

NAMES = st.sampled_from(["versionId", "versionid", "formatType", "companyId", "tab", "versionId"])
VALUES = st.sampled_from(["", "7", "007", "12", "2000056965", "a", "%20", "+", "%2B5", "%zz", "1%2", "x7", "-3"])
PAIRS = st.lists(st.tuples(NAMES, VALUES), min_size=0, max_size=5)
HREFS = st.builds(
    lambda pairs, frag: "/doc?" + "&".join(f"{n}={v}" for n, v in pairs) + frag,
    PAIRS, st.sampled_from(["", "#", "#versionId=9", "#x"]),
)


def python_id(href: str, name: str):
    """First non-blank value of ``name`` as an int, the way parse_qs reads it."""
    values = parse_qs(urlsplit(href).query).get(name)
    if not values:
        return None
    try:
        return int(values[0])
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(HREFS, min_size=50, max_size=120))
def test_query_param_id_matches_parse_qs(spark, hrefs):
    df = spark.createDataFrame([(h,) for h in hrefs], "h string")
    got = [r[0] for r in df.select(query_param_id("h", "versionId")).collect()]
    assert got == [python_id(h, "versionId") for h in hrefs]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SPACES = st.sampled_from([" ", "  ", "\t", " \xa0"])


@st.composite
def date_cells(draw):
    month = draw(st.sampled_from(MONTHS + ["March", "Sept"]))
    month = draw(st.sampled_from([month, month.lower(), month.upper()]))
    day = draw(st.integers(0, 32))
    day_text = draw(st.sampled_from([str(day), f"{day:02d}"]))
    year = draw(st.integers(1999, 2031))
    hour = draw(st.integers(0, 13))
    minute = draw(st.integers(0, 60))
    hour_text = draw(st.sampled_from([str(hour), f"{hour:02d}"]))
    minute_text = draw(st.sampled_from([str(minute), f"{minute:02d}"]))
    meridiem = draw(st.sampled_from(["AM", "PM", "am", "pm", "Pm"]))
    s1, s2, s3 = draw(SPACES), draw(SPACES), draw(SPACES)
    shape = draw(st.sampled_from(["full", "no_time", "time_only"]))
    if shape == "full":
        text = f"{month}{s1}{day_text},{s2}{year}{s3}{hour_text}:{minute_text} {meridiem}"
    elif shape == "no_time":
        text = f"{month} {day_text}, {year}"
    else:
        text = f"{hour_text}:{minute_text} {meridiem}"
    lead, tail = draw(st.sampled_from(["", " ", "\n"])), draw(st.sampled_from(["", "\nUpdated", "  "]))
    return lead + text + tail if lead != "\n" else text + tail


def python_date(cell: str):
    """Date of the first line read with strptime after joining white-space runs."""
    first = cell.split("\n", 1)[0]
    try:
        return dt.datetime.strptime(" ".join(first.split()), "%b %d, %Y %I:%M %p").date()
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(date_cells(), min_size=60, max_size=150))
def test_publish_date_matches_strptime(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "d string")
    got = [r[0] for r in df.select(parsed_publish_date("d")).collect()]
    assert got == [python_date(c) for c in cells]


def test_whitespace_set_is_pythons():
    assert sorted(UNICODE_WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())
