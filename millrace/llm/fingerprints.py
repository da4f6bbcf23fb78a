"""Order MinHash fingerprints: signatures of texts that notice edits, including changed order.

Every run of ``K`` words is numbered among its equals in the text, and its hash with that number
puts it into one of ``BINS`` bins. The ``TUPLE`` smallest of each bin are kept, put back into text
order and hashed together. A bin with fewer runs has no order to keep, as most have in short texts; it gets the
``TUPLE`` smallest of the whole text under a hash of its own. Moving, dropping or inserting a passage
changes the bins that it touches, so the share of equal bins falls with the edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from millrace.llm.columns import let

K, TUPLE = 2, 2
BIN_BITS, POSITION_BITS = 6, 26
BINS, POSITIONS = 1 << BIN_BITS, (1 << POSITION_BITS) - 1
WORD = r"\S{1,12}"


def word_runs(text: Column) -> Column:
    """Hashes of the runs of K words, in text order; words over 12 characters count in pieces.

    A text of fewer words, but not none, has one run.
    """
    def runs(words: Column) -> Column:
        return (F.when(F.size(words) == 0, F.array().cast("array<bigint>"))
                .when(F.size(words) < K, F.array(F.xxhash64(words)))
                .otherwise(F.transform(F.sequence(F.lit(1), F.size(words) - K + 1), lambda at: F.xxhash64(F.slice(words, at, K)))))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), runs)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(value, POSITION_BITS)


def _position(value: Column) -> Column:
    return value.bitwiseAND(F.lit(POSITIONS))


def _packed(hash: Column, position: Column) -> Column:
    """The upper bits of a hash above the lower bits of a position."""
    return hash.bitwiseAND(F.lit(~POSITIONS)).bitwiseOR(_position(position.cast("long")))


def _starts(sorted_values: Column, of: Callable[[Column], Column]) -> Column:
    """Where in a non-empty sorted array the values begin that agree in ``of``."""
    return F.filter(F.sequence(F.lit(0), F.size(sorted_values) - 1),
                    lambda i: (i == 0) | (of(F.get(sorted_values, i)) != of(F.get(sorted_values, i - 1))))


def numbered(runs: Column) -> Column:
    """For each run the hash of (run, how many equal ones came before), packed with its position, sorted."""
    def number(ordered: Column) -> Column:
        def groups(firsts: Column) -> Column:
            ends = F.concat(F.slice(firsts, F.lit(2), F.size(firsts)), F.array(F.size(ordered)))
            return F.flatten(F.zip_with(firsts, ends, lambda first, end: F.transform(
                F.slice(ordered, first + 1, end - first), lambda run, nth: _packed(F.xxhash64(_hash(run), nth), _position(run)))))

        return F.sort_array(let(_starts(ordered, _hash), groups))

    return let(F.sort_array(F.transform(runs, _packed)), number)


def tuples(ordered: Column) -> Column:
    """For each bin TUPLE numbered runs, hashed in text order, above the bin's number: its own
    smallest, or if it has too few, those of the whole text by the bin's own hash."""
    def code(runs: Column, bin: Column) -> Column:
        in_order = F.array_sort(F.transform(runs, lambda v: F.struct(_position(v).alias("at"), _hash(v).alias("run"))))
        hash = F.xxhash64(F.transform(in_order, lambda v: v["run"])).bitwiseAND(F.lit((1 << 32 - BIN_BITS) - 1))
        return F.shiftleft(hash, BIN_BITS).bitwiseOR(bin)

    def of_all(bin: Column) -> Column:
        return code(F.slice(F.sort_array(F.transform(ordered, lambda v: _packed(F.xxhash64(_hash(v), bin), v))), 1, TUPLE), bin)

    def codes(kept: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.size(kept) - 1), lambda i: _bin(F.get(kept, i)) == _bin(F.get(kept, i + TUPLE - 1)))
        return let(full, lambda firsts: F.concat(
            F.transform(firsts, lambda first: code(F.slice(kept, first + 1, TUPLE), _bin(F.get(kept, first)))),
            F.transform(F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
                                       F.transform(firsts, lambda first: _bin(F.get(kept, first)))), of_all)))

    return let(F.filter(ordered, lambda v, i: (i < TUPLE) | (_bin(F.get(ordered, i - TUPLE)) != _bin(v))), codes)


def order_minhash(text: Column) -> Column:
    """The fingerprint: for each bin a number below 2^32 that ends in the bin's. Null and blank texts have none."""
    return let(word_runs(text), lambda runs: F.when(F.size(runs) == 0, runs).otherwise(let(numbered(runs), tuples)))


def likeness(a: Column, b: Column) -> Column:
    """The share of the bins that are equal in both fingerprints; 1 for two empty ones."""
    return F.when((F.array_size(a) == 0) & (F.array_size(b) == 0), F.lit(1.0)).otherwise(F.array_size(F.array_intersect(a, b)) / BINS)


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hex digits for each bin."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v), 8, "0"))), "")


def beside_next(docs: DataFrame, id: str = "doc_id", text: str = "text", least_rows: int = 256) -> tuple[DataFrame, WindowSpec]:
    """``(id, text, bucket, guest, tie)`` and a window in which each row's next one follows it.

    Ids are cut at their quantiles into ranges of about the square root of the row count. Each range also gets the
    first row of the following range as a guest, and the last range that of the first. So texts are
    shuffled once, and no task needs more than a few ranges.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    count = docs.where("id is not null").count()
    ranges = max(2, count // max(least_rows, int(count ** 0.5)))
    cuts = docs.select(F.col("id").cast("double")).approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    docs = Bucketizer(splits=splits, inputCol="id", outputCol="range", handleInvalid="keep").transform(docs)
    bucket = F.when(F.col("id").isNotNull(), F.col("range").cast("long"))
    firsts = docs.where("id is not null").groupBy(bucket.alias("own")).agg(F.min("id").alias("first"))
    order = Window.orderBy("own")
    hosts = firsts.select("first", F.coalesce(F.lag("own").over(order), F.max("own").over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).alias("host"))
    rows = docs.select("id", "text", bucket.alias("own")).join(
        F.broadcast(hosts), F.col("id") == F.col("first"), "left")
    # rows without an id have no next one; they are only spread
    home = F.struct(F.coalesce("own", -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 20))).alias("bucket"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(home)).otherwise(F.array(home, visit))
    placed = rows.select("id", "text", F.explode(places).alias("place")).select("id", "text", "place.*", F.xxhash64("text").alias("tie"))
    return placed, Window.partitionBy("bucket").orderBy("guest", "id", "tie")


def edit_likeness(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How much each document's fingerprint has in common with that of an edited text and of the next document.

    The edited text ends in the start of the next one: its last quarter is replaced by as many
    characters, or all there are. Returns ``(id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next)``. A null text counts as empty. A row without an id has no next one: its
    last quarter is dropped and ``near_next`` is null. Rows that share an id follow each other.
    """
    placed, following = beside_next(docs, id, text)
    text_, quarter = F.coalesce("text", F.lit("")), F.floor(F.length("text") / 4).cast("int")
    known = placed.withColumns({"text": text_, "next_text": F.when(F.col("id").isNotNull(), F.lead(text_).over(following))})
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left(F.coalesce("next_text", F.lit("")), quarter))
    marked = known.select("id", "bucket", "guest", "tie", F.length("text").cast("long").alias("n_chars"), order_minhash(F.col("text")).alias("own"),
                          F.when(~F.col("guest"), edited).alias("edited_text"))
    marked = marked.withColumns({"changed": order_minhash(F.col("edited_text")),
                                 "next": F.when(F.col("id").isNotNull(), F.lead("own").over(following))})
    return marked.where(~F.col("guest")).select(
        F.col("id").alias(id), "n_chars", "edited_text", printed(F.col("own")).alias("fingerprint"),
        printed(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
