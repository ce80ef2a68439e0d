"""Lenient numeric and boolean parsing for scraped JSON values.

Board payloads carry amounts as numbers, numeric text, ``"NaN"`` or ``"n/a"``
and booleans as ``yes``/``0``/``True``.  Values arrive as JSON text (the raw
token taken with ``get_json_object``-style extraction) so the rules below can
tell a JSON number from a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, trim_ws

# A plain decimal number, optionally signed, optionally with exponent.
NUMERIC_RE = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(c) -> Column:
    """Finite number from a JSON scalar rendered as text, else null.

    Accepts numbers and numeric strings; ``NaN``, ``Infinity``, hex and
    free text become null.
    """
    t = trim_ws(col_of(c))
    return F.when(t.rlike(NUMERIC_RE), t.try_cast("double"))


TRUE_WORDS = ["1", "true", "yes", "y", "on"]
FALSE_WORDS = ["0", "false", "no", "n", "off"]


def lenient_bool(raw, json_type) -> Column:
    """Boolean from a JSON scalar: booleans as is, numbers true unless 0,
    text 1/true/yes/y/on and 0/false/no/n/off ignoring case, else null.

    ``raw`` is the scalar as text, ``json_type`` its JSON type name
    (``boolean``, ``number``, ``string``)."""
    raw = col_of(raw)
    json_type = col_of(json_type)
    low = F.lower(trim_ws(raw))
    as_num = raw.try_cast("double")
    return (
        F.when(json_type == "boolean", low == "true")
        .when(json_type == "number", as_num != 0)
        .when(json_type == "string",
              F.when(low.isin(TRUE_WORDS), True).when(low.isin(FALSE_WORDS), False))
    )
