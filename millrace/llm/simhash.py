"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree in full on some of the blocks
that the 64 bits are cut into. Each such choice of blocks with its bits names a shard, and
every fingerprint is dealt to the few shards it belongs to. A shard's fingerprints form a
BK-tree: a node's children are keyed by their Hamming distance to it, so a search follows
only the edges within the radius. Shards with many members are cut into tiles that
search one bounded tree each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from millrace.llm.graph import components

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles as a signed integer; 0 without words.

    Words are runs of anything but ASCII blanks, with A-Z in lower case. A bit is 1 if it is
    set in more than half of the shingles' hashes, repeats included.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else iter([b" ".join(tokens)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = np.fromiter(hashes, np.dtype("<u8"), min(CHUNK, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t, w) for t, w in zip(texts, words)], dtype="int64")


class BKTree:
    """Distinct integers, searchable by Hamming distance."""

    def __init__(self, values: Iterable[int] = ()):
        self.root: tuple[int, dict] | None = None
        for value in values:
            self.add(value)

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (d := (node[0] ^ value).bit_count()):
            child = node[1].get(d)
            if child is None:
                node[1][d] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All stored values at most ``radius`` bits away."""
        todo = [self.root] if self.root else []
        while todo:
            held, children = todo.pop()
            d = (held ^ value).bit_count()
            if d <= radius:
                yield held
            if children:
                for edge in range(max(1, d - radius), d + radius + 1):
                    if edge in children:
                        todo.append(children[edge])


def spanning_links(tree: list[int], queries: list[int] | None, radius: int) -> list[tuple[int, int]]:
    """Enough links to connect all values within ``radius`` of each other: at most one for each value.

    Without ``queries`` the tree's own values are held against each other.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    index, links = BKTree() if queries is None else BKTree(v & (2**64 - 1) for v in tree), []
    for signed in tree if queries is None else queries:
        value = signed & (2**64 - 1)
        for other in index.within(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((value, other))
        if queries is None:
            index.add(value)
    sign = lambda v: v - 2**64 if v >> 63 else v
    return [(sign(a), sign(b)) for a, b in links]


@F.pandas_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def _tile_links(tree: pd.Series, queries: pd.Series, own: pd.Series, radius: pd.Series) -> pd.Series:
    return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(
        [int(v) for v in t], None if o else [int(v) for v in q], r)] for t, q, o, r in zip(tree, queries, own, radius)])


def near_links(prints: DataFrame, radius: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of the long column ``fp`` that connect all
    values at most ``radius`` bits apart.

    The bits are cut into ``radius + 2`` blocks; at least two blocks of such a pair agree, so
    a shard is a pair of blocks with its bits (about 26 bits at radius 3).
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - 1) ^ ((1 << edges[b]) - 1) for b in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - 2**64 if m >> 63 else m for m in masks]
    dealt = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "bits"))
    shared = (dealt.groupBy("choice", "bits").count().where("count > 1")
              .select("choice", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    members = dealt.join(shared, ["choice", "bits"]).withColumn("part", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
    # a member of part p is searched for in the trees of the parts up to p, and is in the tree for those from p on
    tiles = members.select("choice", "bits", "fp", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    in_tree = F.when(F.col("part") <= F.col("other"), F.col("fp"))
    sought = F.when(F.col("part") > F.col("other"), F.col("fp"))
    grouped = (tiles.groupBy("choice", "bits", low.alias("low"), high.alias("high"))
               .agg(F.collect_list(in_tree).alias("tree"), F.collect_list(sought).alias("queries")))
    return grouped.select(F.explode(_tile_links("tree", "queries", F.col("low") == F.col("high"), F.lit(radius))).alias("l")).select("l.*")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links, itself included.
    Null and blank texts have fingerprint zero and are linked like any other. Repeated rows
    are returned as often as they come; rows without an id are placed, but name no component
    (null if a component has no other rows).
    """
    prints = docs.select(F.col(id).alias("id"), _fingerprints(F.col(text), F.lit(words)).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    linked = components(near_links(distinct.select("fp"), radius))
    placed = (distinct.join(linked, distinct["fp"] == linked["node"], "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root"))).checkpoint()
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = placed.join(smallest, "root").select(F.col("fp").alias("its"), "component_id")
    return prints.join(by_print, F.col("fp") == F.col("its")).select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group of near duplicates, unchanged.

    Rows without an id are kept, as no other row is known to stand for them.
    """
    found = near_duplicates(docs, words, radius, id, text)
    dropped = found.where(F.col(id) > F.col("component_id")).select(F.col(id).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id] == dropped["_dropped"], "left_anti")
