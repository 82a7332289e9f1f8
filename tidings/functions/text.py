"""Text columns of the article record, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_input(title="title", summary="summary") -> Column:
    """The text sent to the scoring model: ``title. summary``.

    A null field is written as the word ``None``; nothing is trimmed, so two
    empty fields give ``". "``.  ``concat_ws`` would silently skip nulls, so the
    nulls are replaced explicitly.
    """
    return F.concat(
        F.coalesce(_col(title), F.lit("None")),
        F.lit(". "),
        F.coalesce(_col(summary), F.lit("None")),
    )


def summarise(c, n: int = 200) -> Column:
    """First ``n`` characters (code points) followed by ``...``, always."""
    return F.concat(F.substring(_col(c), 1, n), F.lit("..."))


def is_missing(c) -> Column:
    """Null or exactly ``''``; white space and ``...`` count as present."""
    c = _col(c)
    return c.isNull() | (c == "")


def is_short_title(c, min_length: int = 5) -> Column:
    """A title shorter than ``min_length`` code points; ``''`` is short, null is not."""
    return F.coalesce(F.length(_col(c)) < min_length, F.lit(False))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")


#: A word of a title: an unbroken run of letters and digits of any script.
WORDS = r"[\p{L}\p{Nd}]+"


def title_words(title) -> Column:
    """The different words of a title, in lower case and in order; words are runs of letters and digits."""
    words = F.regexp_extract_all(title, F.lit(WORDS), 0)
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))
