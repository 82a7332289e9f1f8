"""The article topic's wire format: one UTF-8 JSON object per message, no key.

Encoding keeps null fields as JSON ``null``.  Decoding follows one rule for
every consumer (batch, stream, audit): a value decodes when its bytes are
valid UTF-8 forming a JSON object; each field takes the key of the same name
(exact case), a JSON string as is, JSON null or a missing key as null, and any
other value as its compact JSON text.  Extra keys are ignored.  Anything else
is *corrupt*: all five fields null, and the raw text kept when it is UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions import json
from tidings.schema import ARTICLE, ARTICLE_FIELDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_article(*fields: str) -> Column:
    """JSON text of the five article fields, nulls written as ``null``."""
    names = fields or tuple(ARTICLE_FIELDS)
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def utf8_text(value) -> Column:
    """The message bytes as text when they are valid UTF-8, else null."""
    s = _col(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def decode(value, value_is_text: bool = False) -> Column:
    """Decode a message value into a struct of the five fields plus ``corrupt`` and ``raw``.

    Only text that is exactly one JSON object counts (no array, ``null``,
    scalar, truncated or plain text, and nothing after the object).
    """
    raw = _col(value) if value_is_text else utf8_text(value)

    def decoded(parsed: Column) -> Column:
        fields = [parsed[n].alias(n) for n in ARTICLE_FIELDS]
        return F.struct(*fields, parsed.isNull().alias("corrupt"), raw.alias("raw"))

    return json.let(json.strict(raw, ARTICLE), decoded)
