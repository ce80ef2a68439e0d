"""String column helpers with browser-style semantics.

Spark's ``trim`` removes only spaces and Java's ``\\s`` misses the no-break
space, while the source data mixes tabs, CRLF and Unicode spaces.  These
helpers use one explicit white-space class so every job cleans text the same
way, all inside the JVM (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as understood by ECMAScript's \s and String.trim.
WS = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"

# ASCII word-character boundaries (Java's \b is Unicode-aware; these are not).
WORD_BEFORE = "(?<![A-Za-z0-9_])"
WORD_AFTER = "(?![A-Za-z0-9_])"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as individual characters, for character-set trims.
WS_CHARS = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "\u2028\u2029\u202f\u205f\u3000\ufeff"


def trim_ws(c) -> Column:
    """Trim Unicode white space from both ends (a character-set trim, no
    regular expression)."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Collapse every white-space run to one space and trim."""
    return trim_ws(F.regexp_replace(col_of(c), f"{WS}+", " "))


def blank_to_null(c) -> Column:
    """Trimmed text, or null when empty."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def empty_to_null(c) -> Column:
    """Null for the empty string, the value otherwise (no trimming)."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip_tags(c) -> Column:
    """Replace every ``<...>`` tag by a space, collapse white space, trim."""
    return collapse_ws(F.regexp_replace(col_of(c), "<[^>]*>", " "))


def decode_basic_entities(c) -> Column:
    """Decode &nbsp; &lt; &gt; &quot; then &amp; (ampersand last)."""
    c = col_of(c)
    c = F.regexp_replace(c, "&nbsp;", " ")
    c = F.regexp_replace(c, "&lt;", "<")
    c = F.regexp_replace(c, "&gt;", ">")
    c = F.regexp_replace(c, "&quot;", '"')
    return F.regexp_replace(c, "&amp;", "&")


def js_round(c) -> Column:
    """Round half up like ``Math.round`` (Spark's ``round`` sends -2.5 to -3)."""
    return F.floor(col_of(c).cast("double") + F.lit(0.5))


def number_text(c) -> Column:
    """Render a whole double as integer text (``45000.0`` -> ``45000``)."""
    return F.format_string("%d", col_of(c).cast("long"))


def words_regex(words) -> str:
    """A regex alternation matching any of ``words`` as ASCII whole words."""
    import re

    alt = "|".join(re.escape(w) for w in words)
    return f"{WORD_BEFORE}(?:{alt}){WORD_AFTER}"


def contains_any(c, needles) -> Column:
    """True when ``c`` contains any of the literal ``needles``."""
    c = col_of(c)
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out


def sql_str(value: str) -> str:
    """Quote a Python string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
