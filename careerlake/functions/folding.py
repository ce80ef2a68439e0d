"""Case and accent folding for sort keys.

Spark has no Unicode normalisation function, so accents are removed with
``translate`` over a character map generated from Unicode decomposition
data: every Latin letter whose canonical decomposition starts with an ASCII
letter maps to that letter, and accents that follow their letter as characters
of their own are deleted.  The map is built from a rule, not listed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def _accent_map() -> tuple[str, str]:
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    # Characters without a counterpart are deleted.
    return "".join(src) + "".join(map(chr, range(0x0300, 0x0370))), "".join(dst)


ACCENTED, UNACCENTED = _accent_map()


def fold(c) -> Column:
    """Lower-case and strip accents from Latin letters."""
    return F.translate(F.lower(col_of(c)), ACCENTED, UNACCENTED.lower())
