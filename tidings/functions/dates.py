"""Date columns of the article record, as native Spark expressions.

Article dates are stored as text. Three readings of that text are needed:

* **ISO validity** – does the text match extended ISO 8601 (``yyyy-mm-dd``,
  optionally ``T``/space and ``hh``, ``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss``
  with a ``.``/``,`` fraction, optionally ``Z`` or an offset ``+hh``,
  ``+hhmm``, ``+hh:mm``), and is the date a real calendar day from year 1?
* **Event instant** – a valid text with ``Z`` or an offset is that instant;
  a naive one is read in a chosen zone (UTC unless told otherwise); a date
  alone is midnight.
* **RFC 2822** – feed ``pubDate`` values rewritten as ISO 8601 text keeping
  their own offset.

Everything here is a ``Column`` expression, so it runs inside whole-stage
code generation and never leaves the JVM. Nothing depends on the session time
zone: instants are built with an explicit zone, calendar fields are taken from
``TIMESTAMP_NTZ`` wall times, and UTC days come from epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO 8601 as the audit accepts it. Groups: 1 year, 2 month, 3 day,
# 4 hour, 5 minute, 6 second, 7 fraction, 8 zone (Z or offset).
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


ZONE_TAIL = r"(Z|[+-]\d{2}(?::?\d{2})?)$"
FRACTION = r"[.,](\d+)"


def _num(c: Column, pos: int, n: int) -> Column:
    return F.substring(c, pos, n).try_cast("int")


def iso_parts(c) -> Column:
    """Parse an ISO date text into a struct of its parts.

    Fields: ``valid`` (never null), ``year``..``minute`` (int), ``second``
    (decimal seconds, fraction truncated to microseconds), ``zone`` (the
    offset as written, ``Z``, or null when naive), ``offset_minutes`` (0 for
    ``Z`` and naive text), ``has_time``, ``has_fraction``.  Invalid text gives
    ``valid = false`` and null parts.

    One regular expression validates the text; the parts of a valid text sit
    at fixed positions, so they are read with ``substring``, and only the
    variable-length fraction and zone need a (short) pattern each.
    """
    c = _col(c)
    matched = F.coalesce(c.rlike(ISO_PATTERN), F.lit(False))
    y, mo, d = _num(c, 1, 4), _num(c, 6, 2), _num(c, 9, 2)
    has_time = F.length(c) > 10
    hh = F.when(has_time, _num(c, 12, 2)).otherwise(F.lit(0))
    mi = F.when(F.substring(c, 14, 1) == ":", _num(c, 15, 2)).otherwise(F.lit(0))
    has_seconds = (F.substring(c, 14, 1) == ":") & (F.substring(c, 17, 1) == ":")
    ss = F.when(has_seconds, F.substring(c, 18, 2)).otherwise(F.lit("0"))
    frac = F.regexp_extract(c, FRACTION, 1)
    sec = F.concat(ss, F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0")).try_cast("decimal(8,6)")
    zone_text = F.when(has_time, F.regexp_extract(c, ZONE_TAIL, 1)).otherwise(F.lit(""))
    zone = F.when(zone_text == "", F.lit(None).cast("string")).otherwise(zone_text)
    digits = F.regexp_replace(F.substring(zone_text, 2, 5), ":", "")
    magnitude = _num(digits, 1, 2) * 60 + F.coalesce(_num(digits, 3, 2), F.lit(0))
    offset = (
        F.when(zone_text.isin("", "Z"), F.lit(0))
        .when(F.substring(zone_text, 1, 1) == "-", -magnitude)
        .otherwise(magnitude)
    )
    calendar_ok = F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull() & (y >= 1)
    valid = matched & F.coalesce(calendar_ok, F.lit(False))

    def keep(x: Column) -> Column:
        return F.when(valid, x)

    return F.struct(
        valid.alias("valid"),
        keep(y).alias("year"),
        keep(mo).alias("month"),
        keep(d).alias("day"),
        keep(hh).alias("hour"),
        keep(mi).alias("minute"),
        keep(sec).alias("second"),
        keep(zone).alias("zone"),
        keep(offset).alias("offset_minutes"),
        keep(has_time).alias("has_time"),
        keep(frac != "").alias("has_fraction"),
    )


def is_valid_iso(c) -> Column:
    """True when the text is a valid extended ISO 8601 date; false for null and ''."""
    return iso_parts(c)["valid"]


def _wall_ntz(p: Column) -> Column:
    return F.make_timestamp_ntz(p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"])


def _offset(p: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), p["offset_minutes"], F.lit(0))


def event_instant(c, naive_zone: str = "UTC") -> Column:
    """The instant an ISO date text denotes, as a TIMESTAMP; null when invalid.

    An offset or ``Z`` fixes the instant; naive text is read in ``naive_zone``.
    The offset is applied as interval arithmetic, so no zone is parsed per row.
    """
    p = iso_parts(c)
    as_utc = F.make_timestamp(
        p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"], F.lit("UTC")
    ) - _offset(p)
    if naive_zone == "UTC":
        return as_utc
    naive = F.make_timestamp(
        p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"], F.lit(naive_zone)
    )
    return F.when(p["zone"].isNull(), naive).otherwise(as_utc)


def local_wall_time(c, zone: str = "UTC") -> Column:
    """Wall time in ``zone`` (TIMESTAMP_NTZ) of an ISO date text; null when invalid.

    Text with an offset is converted into ``zone``; naive text is taken as
    already local to ``zone``.
    """
    p = iso_parts(c)
    wall = _wall_ntz(p)
    utc_wall = wall - _offset(p)
    if zone == "UTC":
        return utc_wall
    return F.when(p["zone"].isNull(), wall).otherwise(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def utc_day(c) -> Column:
    """UTC calendar date of the event instant of an ISO date text (naive read as UTC)."""
    return F.to_date(local_wall_time(c, "UTC"))


def partition_values(c, zone: str = "UTC") -> list[Column]:
    """``year``, ``month``, ``day`` partition columns of an event date text in ``zone``."""
    w = local_wall_time(c, zone)
    return [F.year(w).alias("year"), F.month(w).alias("month"), F.dayofmonth(w).alias("day")]


def date_shape(c) -> Column:
    """Classify a date text: null, empty, date_only, offset, zulu, naive_fraction, naive or invalid."""
    c = _col(c)
    p = iso_parts(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(~p["valid"], F.lit("invalid"))
        .when(~p["has_time"], F.lit("date_only"))
        .when(p["zone"] == "Z", F.lit("zulu"))
        .when(p["zone"].isNotNull(), F.lit("offset"))
        .when(p["has_fraction"], F.lit("naive_fraction"))
        .otherwise(F.lit("naive"))
    )


def utc_day_of_instant(ts) -> Column:
    """UTC date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).try_cast("int"))


def utc_hour_of_instant(ts) -> Column:
    """A TIMESTAMP truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def _format_wall(y, mo, d, h, mi, s) -> Column:
    """``yyyy-mm-ddThh:mm:ss`` from calendar fields, with no time zone involved."""
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        *[x.cast("int") for x in (y, mo, d, h, mi, s)],
    )


def iso_text_utc(ts) -> Column:
    """An instant written as UTC ``yyyy-mm-ddThh:mm:ss[.ffffff]``, fraction only when non-zero.

    This is how collection time stands in for a missing article date.
    """
    micros = F.unix_micros(_col(ts))
    secs = F.floor(micros / 1_000_000)
    frac = (micros - secs * 1_000_000).cast("long")
    # Formatting a TIMESTAMP (or an NTZ value, which is cast to one) goes
    # through the session zone, so the UTC fields come from epoch arithmetic.
    days = F.floor(secs / 86400)
    day = F.date_from_unix_date(days.cast("int"))
    of_day = (secs - days * 86400).cast("int")
    base = _format_wall(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60,
    )
    return F.when(
        _col(ts).isNotNull(),
        F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))),
    )


# RFC 2822 dates as feeds send them. Groups: 1 day, 2 month name, 3 year,
# 4 hour, 5 minute, 6 second, 7 zone. The weekday is accepted and ignored.
RFC2822_PATTERN = (
    r"^\s*(?:[A-Za-z]{3,9},?\s+)?(\d{1,2})\s+([A-Za-z]+)\s+(\d{4}|\d{2})\s+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s+([+-]\d{4}|[A-Za-z]+))?\s*$"
)

# Month names accepted in pubDate: English abbreviations and full names.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}

# Zone names of RFC 2822 and their offsets; other names give no offset.
ZONE_OFFSETS = {
    "GMT": "+00:00", "UT": "+00:00", "UTC": "+00:00", "Z": "+00:00",
    "EST": "-05:00", "EDT": "-04:00", "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00", "PST": "-08:00", "PDT": "-07:00",
}


def _literal_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def rfc2822_to_iso(c) -> Column:
    """Rewrite an RFC 2822 date text as ISO 8601, keeping the wall time and its offset.

    ``Thu, 18 Jun 2026 00:30:00 +0200`` gives ``2026-06-18T00:30:00+02:00``.
    Two-digit years 00-68 mean 20xx and 69-99 19xx. ``-0000``, unknown zone
    names and a missing zone give naive text. Anything else, impossible dates
    and empty text give null.
    """
    c = _col(c)

    def g(i: int) -> Column:
        return F.regexp_extract(c, RFC2822_PATTERN, i)

    matched = F.coalesce(c.rlike(RFC2822_PATTERN), F.lit(False))
    day = g(1).try_cast("int")
    month = F.element_at(_literal_map(MONTHS), F.lower(g(2)))
    year_text = g(3)
    yy = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, yy)
        .when(yy <= 68, yy + 2000)
        .otherwise(yy + 1900)
    )
    hour = g(4).try_cast("int")
    minute = g(5).try_cast("int")
    second = F.when(g(6) == "", F.lit(0)).otherwise(g(6).try_cast("int"))
    zone_text = g(7)
    numeric = zone_text.rlike(r"^[+-]\d{4}$")
    offset = (
        F.when(numeric & (zone_text == "-0000"), F.lit(None).cast("string"))
        .when(
            numeric,
            F.concat(F.substring(zone_text, 1, 3), F.lit(":"), F.substring(zone_text, 4, 2)),
        )
        .otherwise(F.element_at(_literal_map(ZONE_OFFSETS), F.upper(zone_text)))
    )
    offset_ok = (
        offset.isNull()
        | (F.substring(zone_text, 2, 2).try_cast("int") <= 23) & (F.substring(zone_text, 4, 2).try_cast("int") <= 59)
        | ~numeric
    )
    wall = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    ok = matched & month.isNotNull() & wall.isNotNull() & offset_ok & (hour <= 23) & (minute <= 59) & (second <= 59)
    text = _format_wall(year, month, day, hour, minute, second)
    return F.when(ok, F.concat(text, F.coalesce(offset, F.lit(""))))


# Full French month names, as feeds write them.
FRENCH_MONTHS = {
    "janvier": 1, "février": 2, "mars": 3, "avril": 4, "mai": 5, "juin": 6,
    "juillet": 7, "août": 8, "septembre": 9, "octobre": 10, "novembre": 11, "décembre": 12,
}


def repaired(c) -> Column:
    """A date text that names one date, as valid ISO 8601; any other text as it is.

    Valid texts stay.  RFC 2822 dates, compact ones (``20260314T085453``) and
    French ones (``14 mars 2026``, ``1er mai 2026``) are rewritten if the
    result is valid.
    """
    c = _col(c)
    compact = F.regexp_replace(c, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$", "$1-$2-$3T$4:$5:$6")
    parts = F.split(c, " ")
    day = F.regexp_extract(c, r"^(\d{1,2})(?: |(?<=^1)er )", 1)
    month = F.element_at(_literal_map(FRENCH_MONTHS), F.lower(F.get(parts, 1))).cast("string")
    french = F.concat_ws("-", F.get(parts, 2), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    is_french = (F.size(parts) == 3) & (day != "") & month.isNotNull() & F.get(parts, 2).rlike(r"^\d{4}$")
    new = F.coalesce(rfc2822_to_iso(c), F.when(is_french, french), compact)
    return F.when(~is_valid_iso(c) & is_valid_iso(new), new).otherwise(c)
