"""Jobs over uploaded visit files, each one whole file holding a JSON array of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json import is_object, string_field
from millrace.operators.relational import with_json_array
from millrace.functions.text import after_marker, has_non_blank
from millrace.functions.times import parse_visit_time
from millrace.operators.running import keyed_running_total
from millrace.session import fresh_dir, job_folders
from millrace.sinks.tables import stored_apart
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.keyed_state import FILES_PER_BATCH, run_item_counts, run_running_totals

# Marker of the url field when scanning lines without parsing JSON.
URL_MARKER = '"url":'


def file_visits(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """keep..., ok, pos, e (VARIANT): the object elements of each file, or one row without them where ok is false.

    A file is ok when its whole content is one valid JSON array; it may have no elements.
    """
    parsed = with_json_array(files, keep, "content")
    exploded = parsed.select(*keep, F.col("items").isNotNull().alias("ok"), F.posexplode_outer("items").alias("pos", "e"))
    return exploded.where(is_object("e") | ~F.col("ok")).withColumn("pos", F.col("pos").cast("int"))


def visit_columns(visits: DataFrame) -> DataFrame:
    """path, ok, pos, visit_time, remote_addr, request, url: typed fields of each visit object."""
    return visits.select("path", "ok", "pos", parse_visit_time(string_field("e", "@timestamp")).alias("visit_time"),
                         string_field("e", "remote_addr").alias("remote_addr"),
                         string_field("e", "request").alias("request"), string_field("e", "url").alias("url"))


def visit_records(files: DataFrame) -> DataFrame:
    """path, pos, visit_time, remote_addr, request, url: one typed row per visit object."""
    return visit_columns(file_visits(files).where("ok")).drop("ok")


def visits_with_url(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    v = file_visits(files, keep).where("ok")
    return v.select(*keep, "pos", string_field("e", "url").alias("url"),
                    string_field("e", "remote_addr").alias("remote_addr")).where(F.col("url").isNotNull())


def visits_per_url(files: DataFrame) -> DataFrame:
    return visits_with_url(files).groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def visits_and_invalid_files(files: DataFrame) -> DataFrame:
    """ok, url, path, count: the visits of each url, and a row for each path that is no valid JSON array."""
    visits = file_visits(files).select("ok", F.when(F.col("ok"), string_field("e", "url")).alias("url"), F.when(~F.col("ok"), F.col("path")).alias("path"))
    return visits.where(~F.col("ok") | F.col("url").isNotNull()).groupBy("ok", "url", "path").agg(F.count(F.lit(1)).alias("count"))


def visits_per_url_by_line(files: DataFrame) -> DataFrame:
    """Scan lines for the url marker; the url is the text after it with quotes removed."""
    lines = files.select(F.explode(F.split("content", "\n", -1)).alias("line"))
    hits = lines.where(has_non_blank("line") & F.col("line").contains(URL_MARKER))
    urls = hits.select(F.replace(after_marker("line", URL_MARKER), F.lit('"'), F.lit("")).alias("url"))
    return urls.groupBy("url").agg(F.count(F.lit(1)).alias("count"))


# Entry points: (spark, folder) -> DataFrame


def url_visit_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Visits per URL over all files; paths that are no valid JSON array are listed in ``ok=false`` below ``work``."""
    counts = visits_and_invalid_files(read_table(spark, folder, "visit_files"))
    return stored_apart(counts, job_folders(spark, "url-visit-count", work)("counts"))[0].select("url", "count")


def url_visit_count_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return visits_per_url_by_line(read_table(spark, folder, "visit_files"))


def visit_records_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed visit table and return it; files that are no valid JSON array are listed in ``ok=false`` beside it."""
    out_dir = out_dir or fresh_dir(spark, "visit-records")
    return stored_apart(visit_columns(file_visits(read_table(spark, folder, "visit_files"))), out_dir)[0]


def url_running_counts(files: DataFrame) -> DataFrame:
    """For every visit in arrival order (file time, path, position), its url's visits so far."""
    visits = visits_with_url(files, keep=("path", "modified_at"))
    counted = keyed_running_total(visits, ["url"], ["modified_at", "path", "pos"], None, out="n")
    return counted.select("path", "pos", "url", "n")


def url_visit_running_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per-visit url counts over a stream of visit files; each url's counter is kept in the state store."""
    place = job_folders(spark, "url-visit-running-count", work)
    visits = visits_with_url(stream_table(spark, folder, "visit_files", FILES_PER_BATCH), keep=("path", "modified_at"))
    return run_running_totals(visits, ["url"], ["modified_at", "path", "pos"], None, "n", ["path", "pos", "url"],
                              place("url-running"), place("url-running-ckpt"))


def map_state_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per visiting address, a map url -> visits, kept as streaming state while files arrive."""
    place = job_folders(spark, "map-state-count", work)
    visits = visits_with_url(stream_table(spark, folder, "visit_files", FILES_PER_BATCH)).where(F.col("remote_addr").isNotNull())
    return run_item_counts(visits, "remote_addr", "url", place("visit-map-ckpt"), "visits")


# Reference SQL (DuckDB dialect) over the visit_files table, used by the tests.

VISIT_OBJECTS_SQL = """
SELECT path, modified_at, CAST(pos - 1 AS INTEGER) AS pos, e FROM (
  SELECT path, modified_at, UNNEST(arr) AS e, UNNEST(generate_series(1, len(arr))) AS pos
  FROM (SELECT path, modified_at, CAST(json_extract(content, '$[*]') AS JSON[]) AS arr FROM visit_files
        WHERE json_valid(content) AND json_type(content) = 'ARRAY'))
WHERE json_type(e) = 'OBJECT'
"""


def _str(obj: str, name: str) -> str:
    return f"CASE WHEN json_type({obj}, '$.\"{name}\"') = 'VARCHAR' THEN json_extract_string({obj}, '$.\"{name}\"') END"


VISIT_RECORDS_SQL = f"""
SELECT path, pos, try_strptime({_str('e', '@timestamp')}, '%d/%b/%Y:%H:%M:%S') AS visit_time,
       {_str('e', 'remote_addr')} AS remote_addr, {_str('e', 'request')} AS request, {_str('e', 'url')} AS url
FROM ({VISIT_OBJECTS_SQL})
"""

URL_VISITS_SQL = f"""
SELECT path, modified_at, pos, {_str('e', 'url')} AS url, {_str('e', 'remote_addr')} AS remote_addr
FROM ({VISIT_OBJECTS_SQL}) WHERE {_str('e', 'url')} IS NOT NULL
"""

URL_VISIT_COUNTS_SQL = f"SELECT url, count(*) AS count FROM ({URL_VISITS_SQL}) GROUP BY url"

URL_LINE_COUNTS_SQL = """
SELECT replace(split_part(line, '"url":', 2), '"', '') AS url, count(*) AS count
FROM (SELECT UNNEST(string_split(content, chr(10))) AS line FROM visit_files)
WHERE regexp_matches(line, '\\S') AND contains(line, '"url":')
GROUP BY 1
"""

URL_RUNNING_COUNTS_SQL = f"""
SELECT path, pos, url, count(*) OVER (PARTITION BY url ORDER BY modified_at, path, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM ({URL_VISITS_SQL})
"""

ADDRESS_URL_MAPS_SQL = f"""
SELECT remote_addr, map_from_entries(list(struct_pack(k := url, v := c))) AS visits
FROM (SELECT remote_addr, url, count(*) AS c FROM ({URL_VISITS_SQL}) WHERE remote_addr IS NOT NULL
      GROUP BY remote_addr, url)
GROUP BY remote_addr
"""
