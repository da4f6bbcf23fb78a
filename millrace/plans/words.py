"""Jobs over lines of text: tokens, word counts, line counts and running line counts.

Tokens are cut at every single space as ``functions.text.space_tokens`` describes;
case, tabs and Unicode are kept. Counting is a grouped aggregate with a partial
aggregate before the shuffle, so very frequent words cost one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import full_match, space_tokens
from millrace.operators.distinct import distinct_estimate
from millrace.operators.running import keyed_running_total
from millrace.operators.windows import window_count
from millrace.session import fresh_dir, job_folders
from millrace.sinks.files import save_text_lines
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.keyed_state import FILES_PER_BATCH, run_running_totals
from millrace.streaming.runner import run_update_aggregate

# Text written for each word count: (word,count)
COUNT_LINE_FORMAT = "(%s,%d)"
COUNT_LINE_PATTERN = r"(?s)\A\((.*),(-?\d+)\)\z"
LOWERCASE_WORD = "[a-z]+"
KEYWORDS = 10


def line_tokens(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no"), value: str = "value") -> DataFrame:
    """One row per token: keep..., pos (0-based), token."""
    return lines.select(*keep, F.posexplode(space_tokens(value)).alias("pos", "token"))


def count_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """word, count over all lines (repeated lines count every time)."""
    tokens = lines.select(F.explode(space_tokens(value)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """line, count: whole lines as keys, not split into words."""
    return lines.groupBy(F.col(value).alias("line")).agg(F.count(F.lit(1)).alias("count"))


def distinct_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """distinct_words: the number of distinct tokens (the empty token counts once)."""
    return count_words(lines, value).agg(F.count(F.lit(1)).alias("distinct_words"))


def write_word_counts(counts: DataFrame, out_dir: str) -> None:
    """Write each count as a text line '(word,count)' into a new folder."""
    lines = counts.select(F.format_string(COUNT_LINE_FORMAT, "word", "count").alias("value"))
    save_text_lines(lines, "value", out_dir)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read '(word,count)' text lines back; the count is after the last comma."""
    text = spark.read.option("lineSep", "\n").text(out_dir)
    return text.select(F.regexp_extract("value", COUNT_LINE_PATTERN, 1).alias("word"),
                       F.regexp_extract("value", COUNT_LINE_PATTERN, 2).cast("bigint").alias("count"))


def lowercase_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines made only of one or more lower-case ASCII letters, nothing trimmed."""
    return lines.where(full_match(F.col(value), LOWERCASE_WORD))


def keywords(lines: DataFrame, most: int = KEYWORDS) -> DataFrame:
    """path, position, word, occurrences, files, weight: the words that set each file apart from the others.

    A word weighs more the more often a file has it and the fewer files do; a word of every file weighs nothing.
    Equal weights are ordered by the words' code points. Only a file's best words of each task are shuffled.
    """
    total = lines.select("path").distinct().count()
    tokens = lines.select("path", F.explode(space_tokens("value")).alias("word")).where(F.col("word") != F.lit(""))
    counts = tokens.groupBy("path", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < F.lit(total))
    weight = F.round(F.col("occurrences") * F.log(F.lit(total) / F.col("files")), 6)
    weighed = counts.join(spread, "word").withColumn("weight", weight).where(F.col("weight") > 0)
    best = Window.partitionBy("path").orderBy(F.desc("weight"), "word")
    return weighed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= F.lit(most)).select(
        "path", "position", "word", "occurrences", "files", "weight")


# Entry points: (spark, folder) -> DataFrame


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_tokens(read_table(spark, folder, "text_lines")).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def word_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count words, write '(word,count)' text files to a new folder, and return what was written."""
    out_dir = out_dir or fresh_dir(spark, "word-count")
    write_word_counts(count_words(read_table(spark, folder, "text_lines")), out_dir)
    return read_word_counts(spark, out_dir)


def distinct_word_total(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_words(read_table(spark, folder, "text_lines"))


def file_keywords(spark: SparkSession, folder: str, most: int = KEYWORDS) -> DataFrame:
    return keywords(read_table(spark, folder, "text_lines"), most)


def line_running_counts(lines: DataFrame) -> DataFrame:
    """For every line in arrival order, how many times that exact line has arrived so far."""
    counted = keyed_running_total(lines, ["value"], ["arrived_at", "path", "line_no"], None, out="n")
    return counted.select("path", "line_no", F.col("value").alias("line"), "n")


def running_line_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per-line arrival counts over a landing stream; each line's counter is kept in the state store."""
    place = job_folders(spark, "running-line-count", work)
    lines = stream_table(spark, folder, "text_lines", FILES_PER_BATCH)
    table = run_running_totals(lines, ["value"], ["arrived_at", "path", "line_no"], None, "n", ["path", "line_no", "value"],
                               place("line-running"), place("line-running-ckpt"))
    return table.select("path", "line_no", F.col("value").alias("line"), "n")


def stream_line_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live count per distinct whole line over a landing stream; returns the state after it drains."""
    place = job_folders(spark, "stream-line-count", work)
    lines = stream_table(spark, folder, "text_lines")
    return run_update_aggregate(count_lines(lines), ["line"], place("line-count-log"),
                                place("line-count-ckpt"))


def stream_word_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live count per word over a landing stream; returns the state after it drains."""
    place = job_folders(spark, "stream-word-count", work)
    lines = stream_table(spark, folder, "text_lines")
    return run_update_aggregate(count_words(lines), ["word"], place("word-count-log"),
                                place("word-count-ckpt"))


def stream_distinct_words_approx(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live estimate of the number of distinct words over a landing stream (a theta sketch in state)."""
    place = job_folders(spark, "stream-distinct-words-approx", work)
    lines = stream_table(spark, folder, "text_lines")
    tokens = lines.select(F.explode(space_tokens("value")).alias("word"))
    estimate = tokens.agg(distinct_estimate("word").alias("distinct_words"))
    state = run_update_aggregate(estimate.withColumn("_one", F.lit(1)), ["_one"],
                                 place("distinct-words-log"), place("distinct-words-ckpt"))
    return state.select("distinct_words")


def lowercase_window_count(spark: SparkSession, folder: str, size: str = "5 seconds",
                           watermark: str | None = None, work: str | None = None) -> DataFrame:
    """Per arrival-time window, the number of arriving all-lower-case lines (stream, drained).

    Without ``watermark`` every window stays in state, so lines arriving in any order
    are all counted. With it, windows older than the newest arrival time minus the
    delay are dropped from state and lines arriving later than that are ignored,
    which keeps state bounded on an endless stream.
    """
    place = job_folders(spark, "lowercase-window-count", work)
    lines = lowercase_lines(stream_table(spark, folder, "text_lines"))
    if watermark:
        lines = lines.withWatermark("arrived_at", watermark)
    counts = window_count(lines, "arrived_at", size)
    return run_update_aggregate(counts, ["window_start", "window_end"], place("lowercase-log"),
                                place("lowercase-ckpt"))


# Reference SQL (DuckDB dialect) over the text_lines table, used by the tests.

TOKENS_SQL = """
SELECT path, line_no, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT path, line_no, UNNEST(toks) AS token, UNNEST(generate_series(1, len(toks))) AS pos
  FROM (SELECT path, line_no,
          CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(value, ' '), ' ') END AS toks
        FROM text_lines))
"""

WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY token"

DISTINCT_WORDS_SQL = f"SELECT count(DISTINCT token) AS distinct_words FROM ({TOKENS_SQL})"

KEYWORDS_SQL = f"""
WITH c AS (SELECT path, token AS word, count(*) AS occurrences FROM ({TOKENS_SQL}) WHERE token <> '' GROUP BY ALL),
w AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT path) FROM text_lines) / files), 6) AS weight
      FROM c JOIN (SELECT word, count(*) AS files FROM c GROUP BY word) USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY weight DESC, word) AS INTEGER) AS "position", word, occurrences, files, weight
FROM w WHERE weight > 0 QUALIFY "position" <= 10
"""

LINE_COUNTS_SQL = "SELECT value AS line, count(*) AS count FROM text_lines GROUP BY value"

RUNNING_LINE_COUNTS_SQL = """
SELECT path, line_no, value AS line,
       count(*) OVER (PARTITION BY value ORDER BY arrived_at, path, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM text_lines
"""

LOWERCASE_WINDOW_COUNTS_SQL = """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, count(*) AS count
FROM (SELECT floor(epoch_us(arrived_at) / 5000000) * 5 AS s FROM text_lines
      WHERE regexp_full_match(value, '[a-z]+'))
GROUP BY s
"""
