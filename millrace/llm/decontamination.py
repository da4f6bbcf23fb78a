"""Find and remove training documents that contain passages of benchmark items.

Every window of ten consecutive benchmark words goes into a hash set that each executor
holds; the documents' word windows are scanned against it in one pass without a shuffle.
Windows whose hashes agree are compared word by word before they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.columns import ascii_lower, free_names

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 300_000_000


def normal_words(text: Column) -> Column:
    """Runs of digits, lower-cased letters and non-ASCII characters, in order."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = 10, item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct word windows of the items: ``(length, key, passage, items)``.

    An item of fewer words than ``window`` is one window of its own length; an item without
    words has none. ``items`` lists the ids of the items that hold the window (null ids are left out).
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), normal_words(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    starts = words.where(F.size("words") > 0).select(
        "item", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
    passage = F.slice("words", F.col("at"), F.col("length"))
    return (starts.select("item", "length", F.xxhash64(passage).alias("key"), F.concat_ws(" ", passage).alias("passage"))
            .groupBy("length", "key", "passage").agg(F.collect_set("item").alias("items")))


def passage_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document that holds a benchmark window:
    ``(hit_id, hit_key, n_hit, items)``, where ``hit_key`` is the hash of its text, ``n_hit`` the
    number of words inside an occurrence and ``items`` the sorted ids of the items that occur.

    The set of windows is broadcast up to ``BROADCAST_BYTES`` and joined by a shuffle beyond that. Then
    each window of a document travels as its own words only, not with the whole text.
    """
    known = benchmark_windows(benchmark, window, item, item_text).checkpoint()
    lengths = [r[0] for r in known.select("length").distinct().orderBy("length").collect()]
    size = known.agg(F.sum(F.octet_length("passage") + 50 + 30 * F.size("items"))).first()[0] or 0
    words = docs.select(F.col(id).alias("hit_id"), F.xxhash64(F.col(text)).alias("hit_key"),
                        normal_words(F.col(text)).alias("words"))
    # explode_outer: with explode, Spark would split each text once more to skip empty ones
    starts = words.select("hit_id", "hit_key", "words", F.explode_outer(
        F.when(F.size("words") > 0, F.sequence(F.lit(1), F.size("words")))).alias("at"))
    of = F.lit(lengths[0]) if len(lengths) == 1 else F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))
    starts = starts.withColumn("of", of).where(F.col("at") + F.col("of") - 1 <= F.size("words"))
    passage = F.slice("words", F.col("at"), F.col("of"))
    starts, found_passage = starts.withColumn("window_key", F.xxhash64(passage)), F.concat_ws(" ", passage)
    if size <= BROADCAST_BYTES:
        known = F.broadcast(known)
    else:
        starts, found_passage = starts.withColumn("found", found_passage).drop("words"), F.col("found")
    found = starts.join(known, (F.col("window_key") == known["key"]) & (F.col("of") == known["length"]) & (found_passage == known["passage"]))
    covered = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("of") - 1))
    return (found.select("hit_id", "hit_key", "items", covered.alias("word"))
            .groupBy("hit_id", "hit_key")
            .agg(F.count_distinct("word").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items`` (see ``passage_hits``).

    A null or wordless text has no words and no hits. Repeated rows each get the same figures;
    rows that share an id but differ in text are told apart. Input columns named like one of
    the three results are replaced.
    """
    [key] = free_names(docs, "_text_key")
    own = [F.col(c) for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items")]
    counted = docs.select(*own, F.xxhash64(F.col(text)).alias(key),
                          F.size(normal_words(F.col(text))).cast("long").alias("n_words"))
    hits = passage_hits(docs, benchmark, window, id, text).withColumnsRenamed({"hit_id": key + "i", "hit_key": key + "k"})
    return (counted.join(hits, F.col(id).eqNullSafe(F.col(key + "i")) & (F.col(key) == F.col(key + "k")), "left")
            .select(*own, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id",
                                text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, unchanged."""
    hits = passage_hits(docs, benchmark, window, id, text)
    return docs.join(hits, docs[id].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs[text]) == hits["hit_key"]), "left_anti")
