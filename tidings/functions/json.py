r"""Strict JSON checks, shared by everything that reads JSON text.

Spark's own functions stop at the end of the first value and accept single
quotes.  Here the text is read as a member of a larger object, so that anything
after the value breaks that object, and counted as an element of an array, so
that no further member can follow it.

Spark also reads numbers and writes them again, which turns ``1.50`` into
``1.5`` and cuts long ones.  ``strict`` therefore marks numbers as texts before
it reads them and takes the marks off afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

#: Stands before a number that was made a text; where a text holds this character itself, numbers come as Spark writes them.
_MARK = "\ue000"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: A number, and what stands before it from the last one on, with strings taken as a whole.
_NUMBER = rf'\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
#: Finds every object with a value that may be or hold a number.
_MAY_HOLD_NUMBER = r'"[ \t\r\n]*:[ \t\r\n]*[-0-9{\[]'


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _member(text: Column, schema: str) -> Column:
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), schema, _STRICT)


def _alone(text: Column) -> Column:
    """Whether ``text`` is one value and no more, given that it reads as a member of an object."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def _with_characters(text: Column) -> Column:
    r"""JSON text with emoji and the like as characters, where Spark writes them as pairs of ``\uD...`` escapes."""
    others = F.regexp_replace(text, r"\\(?!uD[89A-F][0-9A-F]{2})|(?<=\\)\\", r"\\\\")
    quoted = F.concat(F.lit('{"text":"'), F.replace(others, F.lit('"'), F.lit('\\"')), F.lit('"}'))
    return F.when(text.contains("\\uD"), F.coalesce(F.from_json(quoted, "text string")["text"], text)).otherwise(text)


def strict(text: Column, fields: T.StructType) -> Column:
    """``text`` read as an object of text ``fields``; null unless it is exactly one well-formed JSON object.

    Values that are no strings come as their compact JSON text, numbers as they are written.
    """
    kind = fields.simpleString()
    marked = F.from_json(F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"'), kind, _STRICT)

    def unmarked(read: Column) -> Column:
        written = {n: F.regexp_replace(read[n], f'"{_MARK}([^"]*)"|^{_MARK}', "$1") for n in fields.names}
        nested = {n: read[n].rlike(r"^[{\[]") for n in fields.names}
        return F.struct(*[F.when(nested[n], _with_characters(written[n])).otherwise(written[n]).alias(n) for n in fields.names])

    def values(read: Column) -> Column:
        with_numbers = text.rlike(_MAY_HOLD_NUMBER) & ~text.contains(_MARK)
        found = F.when(with_numbers, let(marked, unmarked)).otherwise(read["value"])
        return F.when((read["end"] == 1) & read["value"].isNotNull() & _alone(text), found)

    return let(_member(text, f"value {kind}, end int"), values)


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one well-formed JSON value, ``null`` included; false for null."""
    return F.coalesce(_member(text, "end int")["end"] == 1, F.lit(False)) & _alone(text)
