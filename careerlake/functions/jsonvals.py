"""Typed access to fields of landed JSON payloads.

Payloads are parsed once into Spark's ``VARIANT`` type (invalid JSON becomes
null), so every field keeps its JSON type: a number, a numeric string and a
boolean can be told apart, as the lenient conversions require.

Fields are first projected into ``struct<t: type name, r: raw text>``
columns (:func:`extract`); the conversions then read those columns, which
keeps generated code small and evaluates each path once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbers import FALSE_WORDS, NUMERIC_RE, TRUE_WORDS
from .text import WS_CHARS, blank_to_null, col_of, sql_str, trim_ws

NUMERIC_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse(payload) -> Column:
    """Parse JSON text into a variant; null for invalid JSON."""
    return F.try_parse_json(col_of(payload))


def parse_once(payload) -> Column:
    """:func:`parse` as a generator output.

    Filters and projections on fields of the variant cannot be pushed below
    a generator, so the optimizer cannot inline the parse into every field
    expression: each payload is parsed exactly once.  Use in ``select``.
    """
    return F.explode(F.array(parse(payload)))


def field(v, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``, ``$['a-b']``, ``$[0]``)."""
    return F.try_variant_get(col_of(v), path, "variant")


def typed(x) -> Column:
    """``struct(t, r)``: JSON type name and raw text of a variant value."""
    x = col_of(x)
    return F.struct(F.schema_of_variant(x).alias("t"), F.try_variant_get(x, "$", "string").alias("r"))


def typed_at(v: str, path: str) -> Column:
    """``typed`` of the value at ``path`` of variant column ``v``, as SQL text."""
    f = f"try_variant_get(`{v}`, {sql_str(path)}, 'variant')"
    return F.expr(f"named_struct('t', schema_of_variant({f}), 'r', try_variant_get({f}, '$', 'string'))")


def extract(df: DataFrame, v: str, fields: dict[str, str], keep: list[str]) -> DataFrame:
    """Project ``keep`` columns plus one typed struct per named path."""
    return df.select(*keep, *[typed_at(v, path).alias(name) for name, path in fields.items()])


def array(x) -> Column:
    """A variant as an array of variants; null when it is not an array."""
    return F.try_variant_get(col_of(x), "$", "array<variant>")


# Conversions are written as SQL text over a named struct column so each
# column costs one expression parse instead of many client calls.

def _sql(template: str, c) -> Column | None:
    if isinstance(c, str):
        return F.expr(template.format(c=f"`{c}`"))
    return None


_TRIM = "btrim({x}, " + sql_str(WS_CHARS) + ")"
_NUMERIC = sql_str(NUMERIC_TYPES)
_NUMBER_TEXT = sql_str(NUMERIC_RE)
_TEXT_SQL = ("CASE WHEN {c}.t = 'STRING' THEN nullif(" + _TRIM.format(x="{c}.r") + ", '') "
             "WHEN {c}.t RLIKE " + _NUMERIC + " OR {c}.t = 'BOOLEAN' THEN {c}.r END")
_NUMBER_SQL = ("CASE WHEN {c}.t RLIKE " + _NUMERIC + " THEN CAST({c}.r AS DOUBLE) "
               "WHEN {c}.t = 'STRING' AND " + _TRIM.format(x="{c}.r") + " RLIKE " + _NUMBER_TEXT +
               " THEN try_cast(" + _TRIM.format(x="{c}.r") + " AS DOUBLE) END")
_BOOL_WORDS = ("CASE WHEN lower(" + _TRIM.format(x="{c}.r") + ") IN ('1', 'true', 'yes', 'y', 'on') THEN true "
               "WHEN lower(" + _TRIM.format(x="{c}.r") + ") IN ('0', 'false', 'no', 'n', 'off') THEN false END")
_BOOL_SQL = ("CASE WHEN {c}.t = 'BOOLEAN' THEN lower({c}.r) = 'true' "
             "WHEN {c}.t RLIKE " + _NUMERIC + " THEN CAST({c}.r AS DOUBLE) <> 0 "
             "WHEN {c}.t = 'STRING' THEN " + _BOOL_WORDS + " END")


def is_string(c) -> Column:
    fast = _sql("{c}.t = 'STRING'", c)
    return fast if fast is not None else (col_of(c)["t"] == "STRING")


def text(c) -> Column:
    """String (trimmed, blank -> null) or number/boolean as text; objects,
    arrays and nulls give null."""
    fast = _sql(_TEXT_SQL, c)
    if fast is not None:
        return fast
    c = col_of(c)
    return (F.when(c["t"] == "STRING", blank_to_null(c["r"]))
            .when(c["t"].rlike(NUMERIC_TYPES) | (c["t"] == "BOOLEAN"), c["r"]))


def raw_string(c) -> Column:
    """The string exactly as given; non-strings give null."""
    fast = _sql("CASE WHEN {c}.t = 'STRING' THEN {c}.r END", c)
    if fast is not None:
        return fast
    c = col_of(c)
    return F.when(c["t"] == "STRING", c["r"])


def number(c) -> Column:
    """Finite JSON number or numeric text, else null."""
    fast = _sql(_NUMBER_SQL, c)
    if fast is not None:
        return fast
    c = col_of(c)
    s = trim_ws(c["r"])
    return (F.when(c["t"].rlike(NUMERIC_TYPES), c["r"].cast("double"))
            .when((c["t"] == "STRING") & s.rlike(NUMERIC_RE), s.try_cast("double")))


def is_integer(c) -> Column:
    fast = _sql("{c}.t RLIKE " + sql_str(INTEGER_TYPES), c)
    return fast if fast is not None else col_of(c)["t"].rlike(INTEGER_TYPES)


def boolean(c) -> Column:
    """Booleans as is; numbers true unless 0; yes/no-style text; else null."""
    fast = _sql(_BOOL_SQL, c)
    if fast is not None:
        return fast
    c = col_of(c)
    low = F.lower(trim_ws(c["r"]))
    return (F.when(c["t"] == "BOOLEAN", low == "true")
            .when(c["t"].rlike(NUMERIC_TYPES), c["r"].cast("double") != 0)
            .when(c["t"] == "STRING", F.when(low.isin(TRUE_WORDS), True).when(low.isin(FALSE_WORDS), False)))


def texts_sql(v: str, path: str) -> Column:
    """Non-null texts of the array at ``path`` of variant column ``v``."""
    arr = f"try_variant_get(try_variant_get(`{v}`, {sql_str(path)}, 'variant'), '$', 'array<variant>')"
    item = ("named_struct('t', schema_of_variant(x), 'r', try_variant_get(x, '$', 'string'))")
    text = _TEXT_SQL.format(c=f"({item})")
    return F.expr(f"filter(transform(coalesce({arr}, array()), x -> {text}), t -> t IS NOT NULL)")
