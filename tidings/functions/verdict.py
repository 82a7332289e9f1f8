"""Reading a scoring-service reply as a fake-or-not verdict, natively.

The service replies with any JSON value.  The verdict rule is a substring
test: for a JSON object, the article is fake when any value whose key is not
exactly ``text`` contains ``fake`` in any letter case (strings read as
themselves, other values as their JSON text, so nested keys count); for any
other JSON value, when the reply text contains ``fake``.  So ``{"label":
"not fake"}`` is fake and ``{"is_fake": true}`` is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions import json


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parses_as_json(reply) -> Column:
    """Whether the reply is one well-formed JSON value; false for null."""
    return json.is_json(_col(reply))


def is_json_object(reply) -> Column:
    return F.coalesce(_col(reply).rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def verdict(reply) -> Column:
    """The verdict of a reply that parses as JSON (undefined for other text)."""
    r = _col(reply)
    values = F.map_values(F.map_filter(F.from_json(r, "map<string,string>"), lambda k, v: k != F.lit("text")))
    object_fake = F.exists(values, lambda v: F.coalesce(F.lower(v).contains("fake"), F.lit(False)))
    return F.coalesce(
        F.when(is_json_object(r), object_fake).otherwise(F.lower(r).contains("fake")),
        F.lit(False),
    )
