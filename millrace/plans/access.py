"""Jobs over shipped web access-log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.accesslog import parse_access_log
from millrace.operators.distinct import approx_distinct_by
from millrace.operators.relational import require_columns
from millrace.operators.successive import merge_successive
from millrace.operators.windows import window_count
from millrace.session import fresh_dir, job_folders
from millrace.sinks.tables import create_declared_table, insert_by_name
from millrace.sinks.topics import Topic
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.runner import drain, run_append

LOG_KEYS = ("host", "path", "line_no")
USER_URL_DDL = "user STRING, url STRING"
# Seconds without a request after which a client's session is over.
SESSION_PAUSE = 30 * 60
# The pages of a purchase, in order.
CHECKOUT_STEPS = ("/api/goods", "/api/cart", "/api/order", "/api/pay")


def parsed_lines(lines: DataFrame) -> DataFrame:
    return parse_access_log(lines, "message", keep=LOG_KEYS)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(read_table(spark, folder, "access_lines"))


def requests_by_url_path(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("parse_ok") & F.col("request").isNotNull())
    return ok.groupBy(F.substring_index("request", "?", 1).alias("url_path")).agg(
        F.count(F.lit(1)).alias("requests"))


def bytes_per_client(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parse_ok")).groupBy("clientip").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def user_requests(lines: DataFrame, user_name: str) -> DataFrame:
    """user, url of every parsed request whose auth field equals ``user_name`` exactly.

    In a combined log line the auth field is followed by `` [`` and preceded by a
    space, so a matching line always contains `` <user_name> [``; that cheap literal
    test runs first and only the lines passing it are parsed.
    """
    require_columns(lines, ["message"])
    candidates = lines.where(F.col("message").contains(f" {user_name} ["))
    parsed = parse_access_log(candidates, "message")
    return parsed.where(F.col("parse_ok") & (F.col("auth") == F.lit(user_name))).select(
        F.col("auth").alias("user"), F.col("request").alias("url"))


def shipped_once(lines: DataFrame) -> DataFrame:
    """Parsed requests with a time, each once: a line shipped again has the same place and text.

    The text is compared by its digest, so that it is not shuffled.
    """
    parsed = parse_access_log(lines.withColumn("line", F.md5("message")), "message", keep=(*LOG_KEYS, "line"))
    return parsed.where(F.col("parse_ok") & F.col("ts").isNotNull()).select(*LOG_KEYS, "line", "clientip", "ts", "request", "bytes").distinct()


def client_sessions(requests: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """Requests of one address with at most ``pause`` seconds between them, as one row per session."""
    sessions = merge_successive(requests, ["clientip"], ["ts"], {
        "requests": ("sum", F.lit(1)), "total_bytes": ("sum", F.coalesce("bytes", F.lit(0)))},
        within=pause, start="session_start", end="session_end")
    return sessions.drop("same")


def session_funnel(parsed: DataFrame, steps: Sequence[str], pause: int = SESSION_PAUSE) -> DataFrame:
    """How many sessions reached each of ``steps`` (URL paths), one row per step.

    A session reaches a step with a request for it at or after the time it reached the step before;
    other requests may lie between. Log times are whole seconds, so a client's requests are first
    merged into one row per second: a client with a third of all requests stays small, and lines
    shipped again change nothing.
    """
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("a funnel needs one or more steps, each only once")
    asked, reached = [f"asked_{k}" for k in range(len(steps))], [f"reached_{k}" for k in range(len(steps))]
    path = F.coalesce(F.substring_index("request", "?", 1), F.lit(""))
    seconds = parsed.where(F.col("parse_ok") & F.col("ts").isNotNull()).groupBy("clientip", "ts").agg(
        *[F.max(path == F.lit(step)).alias(name) for step, name in zip(steps, asked)])
    in_order = Window.partitionBy("clientip").orderBy("ts")
    silence = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_order))
    visits = (seconds.withColumn("opens", F.coalesce(silence > F.lit(pause * 1_000_000), F.lit(True)).cast("long"))
              .withColumn("session", F.sum("opens").over(in_order)))
    so_far = Window.partitionBy("clientip", "session").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    before = F.lit(True)
    for name, result in zip(asked, reached):
        visits = visits.withColumn(result, F.max(F.col(name) & before).over(so_far))
        before = F.col(result)
    sessions = visits.groupBy("clientip", "session").agg(*[F.max(c).alias(c) for c in reached])
    counts = sessions.agg(*[F.count_if(c).alias(c) for c in reached])
    table = F.array(*[F.struct(F.lit(k).alias("step_no"), F.lit(step).alias("url_path"), F.col(c).alias("sessions"), F.col(reached[0]).alias("first"))
                      for k, (step, c) in enumerate(zip(steps, reached), 1)])
    return counts.select(F.inline(table)).select("step_no", "url_path", "sessions", F.when(F.col("first") > 0, F.col("sessions") / F.col("first")).alias("share"))


# Entry points: (spark, folder) -> DataFrame


def access_log_parse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line into the typed log table, write it, and return the written table."""
    out_dir = out_dir or fresh_dir(spark, "access-log")
    _parsed(spark, folder).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def access_log_stream_parse(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Parse lines as they are shipped and append them to the typed log table (exactly once)."""
    place = job_folders(spark, "access-log-stream-parse", work)
    lines = stream_table(spark, folder, "access_lines")
    return run_append(parsed_lines(lines), place("access-log-table"), place("access-log-ckpt"))


def access_url_count(spark: SparkSession, folder: str) -> DataFrame:
    return requests_by_url_path(_parsed(spark, folder))


def access_status_window_count(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    ok = _parsed(spark, folder).where(F.col("parse_ok") & F.col("ts").isNotNull() & F.col("response").isNotNull())
    return window_count(ok, "ts", size, keys=["response"], out="requests")


def access_bytes_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return bytes_per_client(_parsed(spark, folder))


def access_sessions(spark: SparkSession, folder: str, pause: int = SESSION_PAUSE) -> DataFrame:
    """Visits of each client address, ended by a pause of more than thirty minutes."""
    return client_sessions(shipped_once(read_table(spark, folder, "access_lines")), pause)


def checkout_funnel(spark: SparkSession, folder: str, steps: Sequence[str] = CHECKOUT_STEPS) -> DataFrame:
    """How many visits get from a product to the cart, to an order and to payment."""
    return session_funnel(_parsed(spark, folder), steps)


def approx_distinct_clients_hourly(spark: SparkSession, folder: str) -> DataFrame:
    ok = _parsed(spark, folder).where(F.col("parse_ok") & F.col("ts").isNotNull())
    est = approx_distinct_by(ok, [F.window("ts", "1 hour").alias("w")], "clientip", "clients")
    return est.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clients")


def user_url_filter_insert(spark: SparkSession, folder: str, user_name: str = "Mora",
                           table: str | None = None) -> DataFrame:
    """Insert (user, url) of one user's requests into a declared sink table and return the table."""
    table = table or "user_urls_" + fresh_dir(spark, "t").rsplit("-", 1)[-1]
    create_declared_table(spark, table, USER_URL_DDL, fresh_dir(spark, "user-urls"))
    insert_by_name(user_requests(read_table(spark, folder, "access_lines"), user_name), table)
    return spark.table(table)


def log_shipping(spark: SparkSession, folder: str, topic: Topic | None = None,
                 random_keys: bool = False, work: str | None = None) -> DataFrame:
    """Forward every raw log line, unparsed and without shipper metadata, to a text topic.

    Messages carry no key, or a random UUID key with ``random_keys`` (spreading them
    over the topic's partitions).
    """
    place = job_folders(spark, "log-shipping", work or (topic and topic.work_folder))
    topic = topic or Topic("access-log", folder=place("log-topic"))
    lines = stream_table(spark, folder, "access_lines")
    key = F.expr("uuid()") if random_keys else F.lit(None).cast("string")
    drain(topic.write_stream(lines.select(key.alias("key"), F.col("message").alias("value"))),
          place("log-shipping-ckpt"))
    return topic.read(spark).select("value")


# Reference SQL (DuckDB dialect) over the access_lines table, used by the tests.
# DuckDB's regex engine has no possessive quantifiers; here they match like greedy ones,
# because a backslash can only be consumed as the start of an escape pair.
_RE = (r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(?:(\w+) (\S+)(?: HTTP/([\d.]+))?|(.*?))" '
       r'(\d+|-) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"\z')


_NAMES = ["clientip", "ident", "auth", "tstext", "verb", "request", "httpversion", "rawrequest",
          "response", "bytes", "referrer", "agent"]
_NAME_LIST = "[" + ", ".join(f"'{n}'" for n in _NAMES) + "]"


def _g(name: str) -> str:
    return f"CASE WHEN ok THEN nullif(g.{name}, '') END"


PARSED_LOG_SQL = f"""
SELECT host, path, line_no,
  {_g('clientip')} AS clientip, {_g('ident')} AS ident, {_g('auth')} AS auth,
  CASE WHEN ok THEN try_strptime(nullif(g.tstext, ''), '%d/%b/%Y:%H:%M:%S %z') END AS ts,
  {_g('verb')} AS verb, {_g('request')} AS request, {_g('httpversion')} AS httpversion,
  {_g('rawrequest')} AS rawrequest,
  CASE WHEN ok THEN TRY_CAST(nullif(nullif(g.response, ''), '-') AS INTEGER) END AS response,
  CASE WHEN ok THEN TRY_CAST(nullif(nullif(g.bytes, ''), '-') AS BIGINT) END AS bytes,
  {_g('referrer')} AS referrer, {_g('agent')} AS agent,
  ok AS parse_ok
FROM (SELECT host, path, line_no, coalesce(regexp_matches(message, '{_RE}'), false) AS ok,
             regexp_extract(message, '{_RE}', {_NAME_LIST}) AS g
      FROM access_lines)
"""

URL_PATH_COUNTS_SQL = f"""
SELECT split_part(request, '?', 1) AS url_path, count(*) AS requests
FROM ({PARSED_LOG_SQL}) WHERE parse_ok AND request IS NOT NULL GROUP BY 1
"""

STATUS_MINUTE_COUNTS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end, response, count(*) AS requests
FROM (SELECT floor(epoch_us(ts) / 60000000) * 60 AS s, response FROM ({PARSED_LOG_SQL})
      WHERE parse_ok AND ts IS NOT NULL AND response IS NOT NULL)
GROUP BY s, response
"""

CLIENT_BYTES_SQL = f"""
SELECT clientip, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM ({PARSED_LOG_SQL}) WHERE parse_ok GROUP BY clientip
"""

HOURLY_CLIENTS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end, count(DISTINCT clientip) AS clients
FROM (SELECT floor(epoch_us(ts) / 3600000000) * 3600 AS s, clientip FROM ({PARSED_LOG_SQL})
      WHERE parse_ok AND ts IS NOT NULL)
GROUP BY s
"""

SHIPPED_ONCE_SQL = f"""
SELECT DISTINCT l.host, l.path, l.line_no, l.message, p.clientip, p.ts, p.request, p.bytes
FROM (SELECT DISTINCT host, path, line_no, message FROM access_lines) l, LATERAL (
  {PARSED_LOG_SQL.replace("FROM access_lines", "FROM (SELECT l.host, l.path, l.line_no, l.message)")}) p
WHERE p.parse_ok AND p.ts IS NOT NULL
"""

SESSION_REQUESTS_SQL = f"""
WITH r AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS fresh
           FROM ({SHIPPED_ONCE_SQL}) WINDOW w AS (PARTITION BY clientip ORDER BY ts)),
s AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY clientip ORDER BY ts) AS n FROM r)
"""

SESSIONS_SQL = f"""{SESSION_REQUESTS_SQL}
SELECT clientip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM s GROUP BY clientip, n
"""

# The earliest time at which each session reaches each step, step after step.
CHECKOUT_FUNNEL_SQL = f"""{SESSION_REQUESTS_SQL},
p AS (SELECT clientip, n, ts, split_part(request, '?', 1) AS url_path FROM s),
goods AS (SELECT clientip, n, min(ts) AS t FROM p WHERE url_path = '/api/goods' GROUP BY ALL),
cart AS (SELECT clientip, n, min(ts) AS t FROM p JOIN goods g USING (clientip, n) WHERE url_path = '/api/cart' AND ts >= g.t GROUP BY ALL),
ordered AS (SELECT clientip, n, min(ts) AS t FROM p JOIN cart c USING (clientip, n) WHERE url_path = '/api/order' AND ts >= c.t GROUP BY ALL),
paid AS (SELECT clientip, n, min(ts) AS t FROM p JOIN ordered o USING (clientip, n) WHERE url_path = '/api/pay' AND ts >= o.t GROUP BY ALL),
steps AS (SELECT 1 AS step_no, '/api/goods' AS url_path, count(*) AS sessions FROM goods
          UNION ALL SELECT 2, '/api/cart', count(*) FROM cart
          UNION ALL SELECT 3, '/api/order', count(*) FROM ordered
          UNION ALL SELECT 4, '/api/pay', count(*) FROM paid)
SELECT step_no, url_path, sessions, sessions / nullif((SELECT count(*) FROM goods), 0) AS share FROM steps
"""

USER_URLS_SQL = f"""
SELECT auth AS "user", request AS url FROM ({PARSED_LOG_SQL}) WHERE parse_ok AND auth = 'Mora'
"""

SHIPPED_LINES_SQL = "SELECT message AS value FROM access_lines"
