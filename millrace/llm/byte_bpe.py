"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Each pre-token is a linked list of byte runs. Every mergeable neighbour pair waits in the
bucket of its merge rank, and a two-level bitmap of the non-empty buckets finds the lowest
rank with two find-first-set steps. Pairs that a merge has changed stay in their bucket and
are skipped when they come up, so a pre-token of n bytes takes about n log n steps.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.columns import free_names
from millrace.llm.words import TokenMemory, spaced_parts

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class RankQueue:
    """Positions waiting under their merge ranks; the lowest rank, then position, comes first.

    An emptied queue can be used again; it keeps its buckets.
    """

    def __init__(self):
        self.summary, self.leaves, self.buckets = 0, defaultdict(int), defaultdict(list)

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
            return
        bucket.append(position)
        leaf = rank >> 8
        self.leaves[leaf] |= 1 << (rank & 255)
        self.summary |= 1 << leaf

    def pop(self) -> tuple[int, int]:
        leaf = (self.summary & -self.summary).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        rank = leaf << 8 | low.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.leaves[leaf] = bits ^ low
        if bits == low:
            self.summary ^= 1 << leaf
        return rank, bucket.pop()


def merge(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """The token ids of one pre-token: the lowest-ranked neighbours merge first, ties from the left."""
    rank_of, push, pop = ranks.get, queue.push, queue.pop
    whole = rank_of(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the first byte of a run; a run ends where the next begins
    waiting = [rank_of(piece[at:at + 2]) for at in range(n - 1)] + [None]  # the rank at which a run merges with the next
    for at, rank in enumerate(waiting):
        if rank is not None:
            push(rank, at)
    while queue.summary:
        rank, at = pop()
        if waiting[at] != rank:
            continue
        middle = after[at]
        end = after[at] = after[middle]
        waiting[middle] = waiting[at] = None
        if end < n:
            before[end] = at
            if (new := rank_of(piece[at:after[end]])) is not None:
                waiting[at] = new
                push(new, at)
        if (left := before[at]) >= 0:
            new = waiting[left] = rank_of(piece[left:end])
            if new is not None:
                push(new, left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


def is_word(part: str) -> bool:
    """True for letters with at most a space before them, which always are one pre-token."""
    return part[1:].isalpha() and (part[0] == " " or part[0].isalpha())


class ByteBPE:
    """The vocabulary of a rank file (``base64 rank`` lines), with a memory of encoded words."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        pieces, queue = regex.compile(pattern).findall, RankQueue()

        def merged(piece: str) -> bytes:
            ids = merge(piece.encode(), self.ranks, queue)
            return pack(f"<{len(ids)}I", *ids)

        def encode(part: str) -> bytes:
            if is_word(part):
                return merged(part)
            return b"".join([self.parts[piece] if is_word(piece) else merged(piece) for piece in pieces(part)])

        self.parts = TokenMemory(encode)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.parts.__getitem__, spaced_parts(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The vocabulary of a rank file, read once in each worker."""
    return ByteBPE(path)


def encoded_and_decoded(text: Column, ranks: str) -> Column:
    """A struct of a text column's token ids (null: none) and the SHA-256 of what they decode to.

    ``ids`` are packed unsigned 32-bit integers. Both fields come from one function, as Spark would encode
    every text once more for a second one, and decoded texts never leave it. ``ranks`` is the path of the
    rank file, present on every executor.
    """
    def encode(texts: pa.Array) -> pa.Array:
        bpe, packed, digests = load(ranks), [], []
        for text in texts:
            packed.append(bpe.encode(text.as_py() or ""))
            digests.append(hashlib.sha256(bpe.decode(packed[-1])).hexdigest())
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(digests, pa.string())], ["ids", "decoded_sha256"])

    return F.arrow_udf(encode, "ids binary, decoded_sha256 string")(text)


def token_digests(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text.

    Ids and decoded bytes are hashed where they are made, so neither leaves its task. Null
    and empty texts have no tokens; input columns named like a result are replaced.
    """
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = load(ranks), []
        for text in texts:
            ids = bpe.encode(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    made = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")(F.col(text))
    own, [result] = [c for c in docs.columns if c.lower() not in ("n_tokens", "ids_sha256", "decoded_sha256")], free_names(docs, "_made")
    return docs.select(*own, made.alias(result)).select(*own, f"{result}.*")
