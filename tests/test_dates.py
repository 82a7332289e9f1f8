"""Date rules: ISO validity, event instants, partition values and RFC 2822 rewriting."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidings.functions import dates


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_plain_validity(spark):
    cases = {"2025-11-03T17:20": True, "2025-11-31": False, "yesterday": False, "": False, None: False, "2025-11-03+01:00": False}
    assert _eval(spark, list(cases), dates.is_valid_iso) == list(cases.values())


def test_validity_edges(spark):
    valid = ["2024-02-29", "2026-06-18T08", "2026-06-18 08:54", "2026-06-18T08:54:53+0200",
             "2026-06-18T08:54:53,5", "2026-06-18T08:54:53.123456789-05:00", "0001-01-01", "2026-06-18T08+02:30"]
    invalid = ["2026", "2026-06", "2026-6-8", "08:54:53", "2026-02-30", "0000-01-01", "2026-06-18T24:00:00",
               " 2026-06-18", "2026-06-18\n", "20260618", "20260618T085453", "2026-W25-4",
               "2026-06-18X08:54:53", "2026-06-18Z", "2025-02-29", "2026-06-18T08:60", "2026-06-18T08:54:53+24:00"]
    got = _eval(spark, valid + invalid, dates.is_valid_iso)
    assert got == [True] * len(valid) + [False] * len(invalid)


ISO_RE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?"
)


def python_instant(s: str | None):
    """Brute-force reading of a date text with the standard library."""
    if s is None:
        return None
    m = ISO_RE.fullmatch(s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                           int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z"):
        off = dt.timedelta(0)
    else:
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        off = off if zone[0] == "+" else -off
    return (base - off).replace(tzinfo=dt.timezone.utc)


date_texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "_"]),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["", ".5", ",123", ".1234567", "."]),
        st.sampled_from(["", "Z", "+02:00", "-0530", "+01", "+24:00", "z", "+2"]),
    ),
    st.builds(
        lambda y, h, mi, zone: f"{y:04d}-06-18T{h:02d}{mi}{zone}",
        st.integers(1, 9999), st.integers(0, 23), st.sampled_from(["", ":07", ":07:09", ":07:09.25"]),
        st.sampled_from(["", "Z", "+02:30", "-0545", "+11"]),
    ),
    st.text(alphabet="0123456789-T:+Z. ", max_size=26),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_instant_matches_standard_library(spark, values):
    got = _eval(spark, values, dates.event_instant)
    want = [python_instant(v) for v in values]
    got = [None if g is None else g.astimezone(dt.timezone.utc) for g in got]
    assert got == want


def test_partition_values_follow_zone(spark):
    df = spark.createDataFrame([("2026-06-18T00:30:00+02:00",), ("2026-06-18",), ("bad",)], "e string")
    utc = [tuple(r) for r in df.select(*dates.partition_values("e", "UTC")).collect()]
    paris = [tuple(r) for r in df.select(*dates.partition_values("e", "Europe/Paris")).collect()]
    assert utc == [(2026, 6, 17), (2026, 6, 18), (None, None, None)]
    assert paris == [(2026, 6, 18), (2026, 6, 18), (None, None, None)]


def test_rfc2822_cases(spark):
    cases = {
        "Mon, 01 Jan 2024 12:00:00 +0000": "2024-01-01T12:00:00+00:00",
        "Thu, 18 Jun 2026 00:30:00 +0200": "2026-06-18T00:30:00+02:00",
        "18 Jun 2026 08:54 GMT": "2026-06-18T08:54:00+00:00",
        "Thu, 18 Jun 26 08:54:53 EST": "2026-06-18T08:54:53-05:00",
        "Thu, 18 June 2026 08:54:53 EDT": "2026-06-18T08:54:53-04:00",
        "Fri, 1 Jan 2024 12:00:00 +0000": "2024-01-01T12:00:00+00:00",
        "Thu, 18 Jun 2026 08:54:53 -0000": "2026-06-18T08:54:53",
        "Thu, 18 Jun 2026 08:54:53 CEST": "2026-06-18T08:54:53",
        "Thu, 18 Jun 2026 08:54:53": "2026-06-18T08:54:53",
        "Thu, 18 Jun 68 08:54:53 UT": "2068-06-18T08:54:53+00:00",
        "Thu, 18 Jun 69 08:54:53 Z": "1969-06-18T08:54:53+00:00",
        "Thu, 31 Feb 2026 08:54:53 +0000": None,
        "2026-06-18T08:54:53Z": None,
        "": None,
        None: None,
    }
    assert _eval(spark, list(cases), dates.rfc2822_to_iso) == list(cases.values())


def test_collection_time_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 3, 1, 10, 0, 0, 120, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(dates.iso_text_utc("t")).collect()]
    assert got == ["2026-03-01T10:00:00", "2026-03-01T10:00:00.000120"]


def test_shapes(spark):
    values = [None, "", "2026-06-18", "2026-06-18T08:54:53+02:00", "2026-06-18T08:54:53Z",
              "2026-06-18T08:54:53.5", "2026-06-18T08:54:53", "14 mars 2026"]
    assert _eval(spark, values, dates.date_shape) == [
        "null", "empty", "date_only", "offset", "zulu", "naive_fraction", "naive", "invalid"
    ]


def python_rfc2822(s: str):
    """The standard library's reading of an RFC 2822 date, as ISO text keeping the offset."""
    from email.utils import parsedate_to_datetime

    try:
        return parsedate_to_datetime(s).isoformat()
    except (TypeError, ValueError, IndexError):
        return None


rfc_texts = st.builds(
    lambda wd, d, mon, y, hh, mm, ss, zone: f"{wd}{d} {mon} {y} {hh:02d}:{mm:02d}{ss}{zone}",
    st.sampled_from(["", "Thu, ", "Mon, ", "Fri "]),
    st.integers(0, 32),
    st.sampled_from(["Jan", "Feb", "Jun", "June", "Sep", "September", "Dec", "jun"]),
    st.sampled_from(["2026", "26", "69", "68", "1999", "00"]),
    st.integers(0, 25),
    st.integers(0, 61),
    st.sampled_from(["", ":00", ":59", ":60", ":07"]),
    st.sampled_from(["", " +0200", " -0530", " -0000", " GMT", " UT", " Z", " EST", " PDT", " CEST", " +2400"]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(rfc_texts, min_size=1, max_size=60))
def test_rfc2822_matches_standard_library(spark, values):
    assert _eval(spark, values, dates.rfc2822_to_iso) == [python_rfc2822(v) for v in values]
