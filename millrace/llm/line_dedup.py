"""Remove lines that an earlier document already holds, against an index that grows by batches.

The index keeps the hash of every line seen and the smallest document id that holds it, in
sorted runs (Parquet folders) on levels: a new batch looks its lines up in all runs, adds the
unseen ones as a run of its own, and as soon as a level holds ``fan_in`` runs they are merged
into one run of the next level. So few runs are open at any time, and each line is rewritten
only once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.columns import ascii_lower, free_names

BLANKS = " \t\n\x0b\x0c\r"
RUN_SCHEMA = "line_a bigint, line_b bigint, owner bigint"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, min_chars: int, id: str, text: str) -> DataFrame:
    """``(holder, text_key, line_no, line_a, line_b)`` for each line whose key has ``min_chars`` code points.

    Two hashes with different seeds make 128 bits, so that no two different lines of a corpus
    of trillions are likely to agree.
    """
    lines = docs.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("holder"), F.xxhash64(F.col(text)).alias("text_key"),
        F.posexplode(text_lines(F.col(text))).alias("line_no", "line"))
    keys = lines.select("holder", "text_key", "line_no", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "holder", "text_key", "line_no", F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit("b"), "key").alias("line_b"))


class LineRuns:
    """The index of seen lines: levels of sorted runs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4, min_chars: int = 10):
        self.spark, self.folder, self.fan_in, self.min_chars = spark, folder, fan_in, min_chars
        self.levels: list[list[str]] = []
        self.written = 0

    def table(self) -> DataFrame:
        """All seen lines with their owners; no line is in two runs."""
        return self._read([run for level in self.levels for run in level])

    def absorb(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> None:
        """Add the unseen lines of a batch. Batches must come in ascending order of ids."""
        first = (hashed_lines(docs, self.min_chars, id, text)
                 .groupBy("line_a", "line_b").agg(F.min("holder").alias("owner")))
        if self.levels:
            first = first.join(self.table(), ["line_a", "line_b"], "left_anti")
        self._add(0, first)

    def _read(self, runs: list[str]) -> DataFrame:
        parts = [self.spark.read.schema(RUN_SCHEMA).parquet(run) for run in runs]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], RUN_SCHEMA)

    def _add(self, level: int, rows: DataFrame) -> None:
        run = f"{self.folder.rstrip('/')}/run-{self.written:06d}"
        self.written += 1
        rows.sortWithinPartitions("line_a", "line_b").write.parquet(run)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._add(level + 1, self._read(full).repartition("line_a", "line_b"))


def id_batches(docs: DataFrame, batches: int, id: str = "doc_id") -> list[DataFrame]:
    """``docs`` with ids cut into ranges of about equal row counts, in ascending order."""
    cuts = sorted(set(docs.select(F.col(id).cast("double").alias("v")).approxQuantile(
        "v", [i / batches for i in range(1, batches)], 0.01)))
    edges = [None, *(int(c) for c in cuts), None]
    return [docs.where((F.lit(True) if low is None else F.col(id) > low) & (F.lit(True) if high is None else F.col(id) <= high))
            for low, high in zip(edges, edges[1:])]


def drop_seen_lines(docs: DataFrame, runs: LineRuns, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` (already absorbed by ``runs``) without the lines that a smaller id holds.

    ``text`` keeps its other lines in order; ``n_lines`` and ``n_dropped`` count lines. Lines
    repeated inside their first document stay. A document without an id is left as it is.
    Rows that share an id count as one document. Input columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    key, lines, drops = free_names(docs, "_text_key", "_lines", "_drops")
    dropped = (hashed_lines(docs, runs.min_chars, id, text).join(runs.table(), ["line_a", "line_b"])
               .where("owner < holder").groupBy("holder", "text_key").agg(F.collect_set("line_no").alias(drops))
               .withColumnsRenamed({"holder": key + "h", "text_key": key + "t"}))
    own = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    whole = docs.select(*own, F.xxhash64(F.col(text)).alias(key), text_lines(F.col(text)).alias(lines))
    joined = whole.drop(text).join(dropped, (F.col(id).cast("long") == F.col(key + "h")) & (F.col(key) == F.col(key + "t")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drops))
    kept_text = F.when(F.col(drops).isNull(), F.array_join(lines, "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n"))
    return joined.select(*(kept_text.alias(c) if c == text else F.col(c) for c in own),
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size(drops), F.lit(0)).cast("long").alias("n_dropped"))
