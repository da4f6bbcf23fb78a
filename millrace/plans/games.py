"""Jobs over game-schedule HTTP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json import array_elements, field, is_object, marked_object, object_and_mark, string_field, text_mark
from millrace.functions.text import join_fields
from millrace.operators.relational import compute_once
from millrace.session import fresh_dir, job_folders
from millrace.sinks.tables import stored
from millrace.sources.http import Fetch, fetch_urls, non_ok, urllib_fetch
from millrace.sources.tables import read_table

# Separator of the formatted game line: the full-width colon U+FF1A.
GAME_LINE_SEP = "："


def result_lists(responses: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """keep..., lists: for each usable response the ``list`` of every ``results`` element (NULL where it has none).

    A response is usable when its status is 200 and its whole body is a JSON object with an array ``results``. Bodies may
    be of any size: games are read one by one. Where ``results`` holds other things than objects, its elements are.
    """
    ok = responses.where(F.col("status") == F.lit(200))
    parsed = compute_once(ok, [*keep, "body"], {"_mark": text_mark("body"), "_games": object_and_mark("body", "results:array<struct<list:array<variant>>>")})
    games = marked_object("_games", "_mark")["results"]["list"]
    elements = marked_object(object_and_mark("body", "results:array<variant>"), "_mark")["results"]
    others = F.transform(elements, lambda e: array_elements(field(e, "list")))
    return compute_once(parsed, keep, {"lists": F.coalesce(games, others)}).where(F.col("lists").isNotNull())


def games_in(lists: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """keep..., result_pos, item_pos, game_name, start_time, status_desc: one row per object in the lists."""
    results = lists.select(*keep, F.posexplode("lists").alias("result_pos", "r"))
    items = results.select(*keep, "result_pos", F.posexplode("r").alias("item_pos", "g"))
    return items.where(is_object("g")).select(
        *keep, F.col("result_pos").cast("int").alias("result_pos"), F.col("item_pos").cast("int").alias("item_pos"),
        string_field("g", "gameName").alias("game_name"), string_field("g", "startTime").alias("start_time"),
        string_field("g", "statusDesc").alias("status_desc"))


def scheduled_games(responses: DataFrame) -> DataFrame:
    """request_id, result_pos, item_pos, game_name, start_time, status_desc, line."""
    return games_in(result_lists(responses)).withColumn(
        "line", join_fields(GAME_LINE_SEP, F.col("game_name"), F.col("start_time"), F.col("status_desc")))


def current_games(responses: DataFrame) -> DataFrame:
    """The games of each url's latest usable response; at equal times the larger request_id is the later one."""
    ids = ("url", "fetched_at", "request_id")
    usable = stored(result_lists(responses, ids), "usable-responses")
    newest = usable.groupBy("url").agg(F.max(F.struct("fetched_at", "request_id")).alias("_n")).select("_n.request_id")
    games = games_in(usable.join(newest, "request_id", "left_semi"), ids)
    return games.select("url", "result_pos", "item_pos", "request_id", "fetched_at", "game_name", "start_time", "status_desc")


def game_schedule_ingest(spark: SparkSession, folder: str, urls: DataFrame | None = None, fetch: Fetch = urllib_fetch,
                         timeout: float = 10.0, work: str | None = None) -> DataFrame:
    """One record per scheduled game, from stored responses or, given ``urls`` (request_id, url), from new ones.

    Each url is fetched once, within ``timeout`` seconds. Responses whose status is not 200 are
    listed in ``failed-responses`` below ``work``.
    """
    place = job_folders(spark, "game-schedule", work)
    responses = read_table(spark, folder, "game_responses") if urls is None else stored(fetch_urls(urls, fetch=fetch, timeout=timeout), "game-responses")
    non_ok(responses).select("request_id", "url", "status").write.parquet(place("failed-responses"))
    return scheduled_games(responses)


def game_schedule_current(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the schedule as each url last reported it to a new table and return it."""
    out_dir = out_dir or fresh_dir(spark, "current-games")
    current_games(read_table(spark, folder, "game_responses")).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def game_status_count(spark: SparkSession, folder: str) -> DataFrame:
    games = game_schedule_ingest(spark, folder)
    return games.groupBy("status_desc").agg(F.count(F.lit(1)).alias("games"))


# Reference SQL (DuckDB dialect) over the game_responses table, used by the tests.

def _s(name: str) -> str:
    return f"CASE WHEN json_type(g, '$.{name}') = 'VARCHAR' THEN json_extract_string(g, '$.{name}') END"


SCHEDULED_GAMES_SQL = f"""
SELECT request_id, result_pos, item_pos, game_name, start_time, status_desc,
       coalesce(game_name, '') || '：' || coalesce(start_time, '') || '：' || coalesce(status_desc, '') AS line
FROM (
  SELECT request_id, result_pos, CAST(ip - 1 AS INTEGER) AS item_pos, g,
         {_s('gameName')} AS game_name, {_s('startTime')} AS start_time, {_s('statusDesc')} AS status_desc
  FROM (
    SELECT request_id, result_pos, UNNEST(items) AS g, UNNEST(generate_series(1, len(items))) AS ip
    FROM (
      SELECT request_id, CAST(rp - 1 AS INTEGER) AS result_pos, CAST(json_extract(r, '$.list[*]') AS JSON[]) AS items
      FROM (
        SELECT request_id, UNNEST(res) AS r, UNNEST(generate_series(1, len(res))) AS rp
        FROM (SELECT request_id, CAST(json_extract(body, '$.results[*]') AS JSON[]) AS res FROM game_responses
              WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                AND json_type(body, '$.results') = 'ARRAY'))
      WHERE json_type(r, '$.list') = 'ARRAY'))
  WHERE json_type(g) = 'OBJECT')
"""

GAME_STATUS_COUNTS_SQL = f"SELECT status_desc, count(*) AS games FROM ({SCHEDULED_GAMES_SQL}) GROUP BY status_desc"

CURRENT_GAMES_SQL = f"""
SELECT r.url, g.result_pos, g.item_pos, r.request_id, r.fetched_at, g.game_name, g.start_time, g.status_desc
FROM ({SCHEDULED_GAMES_SQL}) g JOIN (
  SELECT url, request_id, fetched_at FROM game_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) = 1) r USING (request_id)
"""
