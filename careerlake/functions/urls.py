"""URL canonicalisation for duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, trim_ws

SPECIAL = "^(?i)(https?|wss?|ftp)://([^/?#]*)(.*)\\z"
DEFAULT_PORTS = {"http": "80", "https": "443", "ws": "80", "wss": "443", "ftp": "21"}


def _drop_one_slash(c: Column) -> Column:
    return F.regexp_replace(c, "/\\z", "")


def canonical_url(url) -> Column:
    """Canonical form: for an absolute URL its serialisation with scheme and
    host lower-cased, default port dropped and fragment removed, then one
    trailing ``/`` removed; an unparsable URL only loses one trailing ``/``;
    blank gives null."""
    u = col_of(url)
    scheme = F.lower(F.regexp_extract(u, SPECIAL, 1))
    authority = F.regexp_extract(u, SPECIAL, 2)
    rest = F.regexp_replace(F.regexp_extract(u, SPECIAL, 3), "#.*\\z", "")
    userinfo = F.regexp_extract(authority, "^(.*@)?", 1)
    hostport = F.regexp_replace(authority, "^.*@", "")
    host = F.lower(F.regexp_extract(hostport, "^([^:]*)", 1))
    port = F.regexp_extract(hostport, ":([0-9]*)\\z", 1)
    port_ok = ~hostport.contains(":") | hostport.rlike(":[0-9]*\\z")
    default = F.create_map(*[F.lit(x) for kv in DEFAULT_PORTS.items() for x in kv])[scheme]
    port_part = F.when((port == "") | (port == default), F.lit("")).otherwise(F.concat(F.lit(":"), port))
    path = F.when((rest == "") | rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest)
    valid = u.rlike(SPECIAL) & (host != "") & ~host.rlike("[\\s<>^|%]") & port_ok
    special = F.concat(scheme, F.lit("://"), userinfo, host, port_part, path)
    other_scheme = u.rlike("^[A-Za-z][A-Za-z0-9+.-]*:[^\\s]*\\z") & ~u.rlike("^(?i)(https?|wss?|ftp|file):")
    other = F.concat(F.lower(F.regexp_extract(u, "^([^:]*):", 1)), F.lit(":"),
                     F.regexp_replace(F.regexp_replace(u, "^[^:]*:", ""), "#.*\\z", ""))
    canon = (F.when(valid, special).when(other_scheme, other).otherwise(u))
    return F.when(u.isNotNull() & (trim_ws(u) != ""), _drop_one_slash(canon))


def stable_id(key) -> Column:
    """A UUID-shaped id derived from ``key`` (same key, same id, on retry)."""
    h = F.sha2(col_of(key), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
