"""Combined-format web access log lines to typed columns.

The pattern below is the combined access-log layout (client, ident, auth, [time],
"request", status, bytes, "referrer", "agent"). A request line is either
``VERB TARGET[ HTTP/version]`` or any other quoted text, kept as ``rawrequest``.
The whole message must match.

Parsing is one regex pass per line on the JVM: ``regexp_replace`` rewrites a
matching line into its twelve groups joined by a control character, which ``split``
then cuts apart, and leaves any other line unchanged. A rewritten line is always
shorter than the original (the brackets, quotes and spaces of the layout are dropped
and only eleven separators added), so "the rewrite differs from the line" is an
exact match test. A row whose fields contain the separator falls back to one
``regexp_extract`` per field, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import parse_log_time
from millrace.operators.relational import compute_once

# Combined access-log line; twelve groups in the order of ACCESS_FIELDS.
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(?:(\w+) (\S+)(?: HTTP/([\d.]+))?|(.*?))" '
    r'(\d+|-) (\d+|-) "((?:[^"\\]|\\.)*+)" "((?:[^"\\]|\\.)*+)"\z'
)

# Group names, in pattern order.
ACCESS_FIELDS = ["clientip", "ident", "auth", "timestamp", "verb", "request", "httpversion",
                 "rawrequest", "response", "bytes", "referrer", "agent"]

PARSED_COLUMNS = ["clientip", "ident", "auth", "ts", "verb", "request", "httpversion",
                  "rawrequest", "response", "bytes", "referrer", "agent", "parse_ok"]

GROUP_SEP = "\u0001"
_REWRITE = GROUP_SEP.join(f"${i}" for i in range(1, len(ACCESS_FIELDS) + 1))


def _rewrite(m: Column) -> Column:
    return F.regexp_replace(m, COMBINED_LOG_PATTERN, _REWRITE)


def _groups(rewritten: Column) -> Column:
    return F.split(rewritten, GROUP_SEP, -1)


def _matched(m: Column, rewritten: Column) -> Column:
    return F.coalesce(rewritten != m, F.lit(False))


def _fields_from(m: Column, ok: Column, parts: Column) -> list[Column]:
    clean = F.size(parts) == F.lit(len(ACCESS_FIELDS))

    def group(i: int) -> Column:
        text = F.when(clean, parts.getItem(i)).otherwise(F.regexp_extract(m, COMBINED_LOG_PATTERN, i + 1))
        return F.when(ok & (text != F.lit("")), text)

    g = {name: group(i) for i, name in enumerate(ACCESS_FIELDS)}
    cols = {
        "clientip": g["clientip"], "ident": g["ident"], "auth": g["auth"],
        "ts": parse_log_time(g["timestamp"]), "verb": g["verb"], "request": g["request"],
        "httpversion": g["httpversion"], "rawrequest": g["rawrequest"],
        "response": F.when(g["response"] != F.lit("-"), g["response"]).try_cast("int"),
        "bytes": F.when(g["bytes"] != F.lit("-"), g["bytes"]).try_cast("bigint"),
        "referrer": g["referrer"], "agent": g["agent"],
    }
    return [cols[name].alias(name) for name in PARSED_COLUMNS[:-1]] + [ok.alias("parse_ok")]


def access_fields(message: Column | str) -> list[Column]:
    """Typed columns for one message, in ``PARSED_COLUMNS`` order.

    Unmatched or empty groups, and ``-`` for status or bytes, give NULL; a line that
    does not match has every field NULL and ``parse_ok`` false.
    """
    m = F.col(message) if isinstance(message, str) else message
    rewritten = _rewrite(m)
    return _fields_from(m, _matched(m, rewritten), _groups(rewritten))


def parse_access_log(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per input row; ``keep`` columns are carried through unchanged.

    The rewrite and its split are computed once per row (see ``compute_once``), so
    each field is an array lookup and filters on the fields never re-run the regex.
    """
    m = F.col(message)
    staged = compute_once(df, keep, {"_msg": m, "_rw": _rewrite(m)})
    staged = compute_once(staged, keep, {"_msg": F.col("_msg"), "_ok": _matched(F.col("_msg"), F.col("_rw")),
                                         "_parts": _groups(F.col("_rw"))})
    return staged.select(*keep, *_fields_from(F.col("_msg"), F.col("_ok"), F.col("_parts")))
