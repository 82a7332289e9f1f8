"""DuckDB SQL text of the date and text rules, for the reference SQL of the jobs.

Each job that can be stated in plain SQL carries that SQL beside its code; the
tests run it on DuckDB over the same tables and compare.  These helpers write
the shared rules (ISO validity, event instant, model input) once, as DuckDB
expressions, so that every reference query states them the same way.
"""

from __future__ import annotations

# Extended ISO 8601 for RE2 full matching (same groups as the Spark pattern).
ISO_RE = (
    r"(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?"
)


def iso_valid(c: str) -> str:
    """Boolean: valid extended ISO 8601 text, false for null."""
    return (
        f"(coalesce(regexp_full_match({c}, '{ISO_RE}'), false) "
        f"AND try_cast(substr({c}, 1, 10) AS DATE) IS NOT NULL AND substr({c}, 1, 4) <> '0000')"
    )


def _g(c: str, i: int) -> str:
    return f"regexp_extract({c}, '^{ISO_RE}$', {i})"


def _offset_minutes(c: str) -> str:
    z = _g(c, 8)
    digits = f"replace(substr({z}, 2), ':', '')"
    return (
        f"(CASE WHEN {z} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({z}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({digits}, 1, 2) AS INTEGER) * 60 + "
        f"CASE WHEN length({digits}) = 4 THEN CAST(substr({digits}, 3, 2) AS INTEGER) ELSE 0 END) END)"
    )


def wall_time(c: str) -> str:
    """Naive TIMESTAMP of the written wall time (fraction truncated to microseconds)."""
    sec = (
        f"(CAST(coalesce(nullif({_g(c, 6)}, ''), '0') AS DOUBLE) + "
        f"CAST('0.' || rpad(substr({_g(c, 7)}, 1, 6), 6, '0') AS DECIMAL(7,6)))"
    )
    return (
        f"make_timestamp(CAST(substr({c}, 1, 4) AS BIGINT), CAST(substr({c}, 6, 2) AS BIGINT), "
        f"CAST(substr({c}, 9, 2) AS BIGINT), CAST(coalesce(nullif({_g(c, 4)}, ''), '0') AS BIGINT), "
        f"CAST(coalesce(nullif({_g(c, 5)}, ''), '0') AS BIGINT), {sec})"
    )


def utc_wall(c: str) -> str:
    """Naive UTC TIMESTAMP of the event instant (naive text read as UTC); null when invalid."""
    return (
        f"(CASE WHEN {iso_valid(c)} THEN {wall_time(c)} - to_minutes(CAST({_offset_minutes(c)} AS BIGINT)) END)"
    )


def instant(c: str) -> str:
    """TIMESTAMPTZ of the event instant; null when invalid."""
    return f"({utc_wall(c)} AT TIME ZONE 'UTC')"


def model_input(title: str = "title", summary: str = "summary") -> str:
    return f"(coalesce({title}, 'None') || '. ' || coalesce({summary}, 'None'))"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def incomplete() -> str:
    return f"({missing('title')} OR {missing('summary')} OR {missing('source')})"


def short_title() -> str:
    return "coalesce(length(title) < 5, false)"
