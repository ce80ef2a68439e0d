"""Visitor classification for résumé-link clicks.

Everything is a native column expression so the click enrichment stays in
whole-stage code generation even over the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS_CHARS, col_of, sql_str, trim_ws, words_regex

# User-agent words that mark automated clients (matched as whole words).
BOT_WORDS = [
    "bot", "crawler", "spider", "preview", "scanner", "security", "headless",
    "curl", "wget", "slackbot", "discordbot", "facebookexternalhit",
    "whatsapp", "skypeuripreview", "linkedinbot", "googleimageproxy",
]
BOT_RE = "(?i)" + words_regex(BOT_WORDS)

# Default ports of the special URL schemes; a URL keeps any other port.
DEFAULT_PORTS = {"http": "80", "https": "443", "ftp": "21", "ws": "80", "wss": "443"}


def user_agent(c) -> Column:
    """Trimmed agent, '' when null."""
    return F.coalesce(trim_ws(col_of(c)), F.lit(""))


def is_bot(ua) -> Column:
    return col_of(ua).rlike(BOT_RE)


def device_type(lua) -> Column:
    lua = col_of(lua)
    return (F.when(lua.rlike("tablet|ipad"), "tablet")
            .when(lua.rlike("mobile|iphone|android"), "mobile")
            .when(lua.rlike("windows|macintosh|linux|x11|cros"), "desktop")
            .otherwise("unknown"))


def ua_family(lua, bot) -> Column:
    lua = col_of(lua)
    return (F.when(col_of(bot), "bot")
            .when(lua.contains("edg/"), "edge")
            .when(lua.contains("opr/") | lua.contains("opera"), "opera")
            .when(lua.contains("chrome/"), "chrome")
            .when(lua.contains("firefox/"), "firefox")
            .when(lua.contains("safari/"), "safari")
            .otherwise("unknown"))


def os_family(lua) -> Column:
    lua = col_of(lua)
    return (F.when(lua.contains("windows"), "windows")
            .when(lua.contains("android"), "android")
            .when(lua.contains("iphone") | lua.contains("ipad") | lua.contains("ios"), "ios")
            .when(lua.contains("mac os") | lua.contains("macintosh"), "macos")
            .when(lua.contains("linux"), "linux")
            .otherwise("unknown"))


def ip_prefix(ip) -> Column:
    """Network prefix of an address: IPv4 /24 or the first four IPv6 groups."""
    t = trim_ws(col_of(ip))
    clean = F.when(t.startswith("::ffff:"), F.substring(t, 8, 1 << 20)).otherwise(t)
    v4 = F.regexp_extract(clean, "^([0-9]+[.][0-9]+[.][0-9]+)[.][0-9]+\\z", 1)
    groups = F.slice(F.filter(F.split(clean, ":"), lambda g: g != ""), 1, 4)
    v6 = F.array_join(groups, ":")
    return (F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
            .when(v4 != "", F.concat(v4, F.lit(".0/24")))
            .when(clean.contains(":") & (v6 != ""), F.concat(v6, F.lit("::/64"))))


def url_host(url) -> Column:
    """Lower-cased host of an absolute URL plus a non-default port, else null.

    One pattern match pulls out the authority; the host and port are then
    split from that short string with plain string functions.
    """
    u = trim_ws(col_of(url))
    authority = F.regexp_extract(u, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    scheme = F.lower(F.substring_index(u, "://", 1))
    hostport = F.regexp_replace(authority, "^[^@]*@", "")
    # An IPv6 address stands in brackets, as it has colons of its own.
    address = F.regexp_extract(hostport, r"^\[[0-9A-Fa-f:.]+\]", 0)
    name = F.when(address != "", address).otherwise(F.substring_index(hostport, ":", 1))
    host, tail = F.lower(name), F.substr(hostport, F.length(name) + 1)
    port = F.substr(tail, F.lit(2))
    default_port = F.coalesce(
        F.create_map(*[x for kv in DEFAULT_PORTS.items() for x in map(F.lit, kv)])[scheme],
        F.lit(""))
    port_norm = F.regexp_replace(port, "^0+(?=[0-9])", "")
    full = F.when((port_norm == "") | (port_norm == default_port), host) \
        .otherwise(F.concat(host, F.lit(":"), port_norm))
    ok = (host != "") & ~host.rlike("\\s") & tail.rlike(r"^(:[0-9]*)?\z")
    return F.when(ok, full)


# The same rules as SQL text over a named column, for plans built many times
# (one expression parse instead of a call per operator).
_WS_TRIM = "btrim({c}, " + sql_str(WS_CHARS) + ")"
USER_AGENT_SQL = "coalesce(" + _WS_TRIM + ", '')"
# A whole-word bot word needs the word as a substring: test the cheap
# substrings first and run the word-boundary pattern only on candidates.
_BOT_CANDIDATE = "(" + " OR ".join(f"contains({{c}}, '{w}')" for w in BOT_WORDS
                                   if not any(o != w and o in w for o in BOT_WORDS)) + ")"
BOT_SQL = "(" + _BOT_CANDIDATE + " AND {c} RLIKE " + sql_str(BOT_RE) + ")"


def _any(words):
    return "(" + " OR ".join(f"contains({{c}}, '{w}')" for w in words) + ")"


DEVICE_SQL = ("CASE WHEN " + _any(["tablet", "ipad"]) + " THEN 'tablet' "
              "WHEN " + _any(["mobile", "iphone", "android"]) + " THEN 'mobile' "
              "WHEN " + _any(["windows", "macintosh", "linux", "x11", "cros"]) + " THEN 'desktop' ELSE 'unknown' END")
FAMILY_SQL = ("CASE WHEN " + BOT_SQL + " THEN 'bot' WHEN contains({c}, 'edg/') THEN 'edge' "
              "WHEN contains({c}, 'opr/') OR contains({c}, 'opera') THEN 'opera' "
              "WHEN contains({c}, 'chrome/') THEN 'chrome' WHEN contains({c}, 'firefox/') THEN 'firefox' "
              "WHEN contains({c}, 'safari/') THEN 'safari' ELSE 'unknown' END")
FAMILY_AFTER_BOT_SQL = FAMILY_SQL.replace(BOT_SQL, "is_likely_bot")
OS_SQL = ("CASE WHEN contains({c}, 'windows') THEN 'windows' WHEN contains({c}, 'android') THEN 'android' "
          "WHEN contains({c}, 'iphone') OR contains({c}, 'ipad') OR contains({c}, 'ios') THEN 'ios' "
          "WHEN contains({c}, 'mac os') OR contains({c}, 'macintosh') THEN 'macos' "
          "WHEN contains({c}, 'linux') THEN 'linux' ELSE 'unknown' END")
# Over ``_clean``: the trimmed address without an IPv4-mapped prefix.
CLEAN_IP_SQL = "CASE WHEN startswith({c}, '::ffff:') THEN substr({c}, 8) ELSE {c} END"
_V6 = "array_join(slice(filter(split(_clean, ':'), g -> g != ''), 1, 4), ':')"
IP_PREFIX_SQL = ("CASE WHEN _clean IS NULL OR _tip = '' THEN NULL "
                 "WHEN _clean RLIKE " + sql_str("^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+\\z") + " "
                 "THEN concat(regexp_extract(_clean, '^([0-9]+[.][0-9]+[.][0-9]+)[.]', 1), '.0/24') "
                 "WHEN contains(_clean, ':') AND " + _V6 + " != '' THEN concat(" + _V6 + ", '::/64') END")
FINGERPRINT_SQL = ("CASE WHEN _prefix IS NOT NULL OR _ua != '' THEN concat_ws('|', coalesce(_prefix, 'na'), "
                   "CASE WHEN _lua = '' THEN 'na' ELSE _lua END, date_format(clicked_at, 'yyyy-MM-dd')) END")
