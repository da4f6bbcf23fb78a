"""Repair of conversations: the cheapest edits after which a chat is well formed.

A well-formed conversation is empty, or has turns of user and assistant that take turns, from a user's to an
assistant's, and perhaps a system turn ahead. A turn can be kept, given to the other speaker or deleted, and empty
turns can be inserted; blank and repeated turns must go, and keeping a turn that breaks off costs extra.

Each turn is one symbol, and what the rest of a conversation costs from each state is a vector of
four numbers. Less their minimum, few such vectors exist, so tables hold for each vector and each block of ``BLOCK``
symbols which vector lies before the block and how much is added. A conversation is read from its end by one
look-up for each block. The edits are then traced from its start: each block is expanded backwards from
the vector that was found behind it, and among equally cheap edits the first by alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructType

from millrace.llm.ranks import group_key, ranked

START, SYSTEM, USER, ASSISTANT = range(4)  # states, by the last turn that stays
DUE = (USER, USER, ASSISTANT, USER)  # the speaker that an inserted or reassigned turn gets in each state
FOLLOWS = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}  # by state and speaker of a kept turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REASSIGN, BREAKS_OFF = 2, 5, 1, 5  # costs; keeping is free

# a turn's symbol is "A" + 4 * speaker (system, user, assistant, other) + fault (none, truncated, duplicate, blank)
SPEAKERS = "sua"
KINDS = 9  # symbols that differ in their costs: speaker and truncation, or 8 for turns that must go
KIND_OF = bytes.maketrans(bytes(range(65, 81)), bytes(8 if fault > 1 else 2 * speaker + fault for speaker in range(4) for fault in range(4)))
BLOCK = 4
SEGMENT = 4096  # turns that are gathered at once

WHITE = " \t\n\x0b\x0c\r"
REPORT = StructType().add("cost", LongType()).add("audit", StringType())


def row_edits(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a turn, by alphabet."""
    yield "D", DELETE, state
    if kind < 8:
        speaker, extra = kind // 2, BREAKS_OFF * (kind % 2)
        if (state, speaker) in FOLLOWS:
            yield "K", extra, FOLLOWS[state, speaker]
        yield "R", extra + REASSIGN, DUE[state]


def with_inserts(costs: list[float]) -> tuple[int, ...]:
    """Costs from each state on when turns may also be inserted there."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[due]) for cost, due in zip(costs, DUE)]
    return tuple(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, list[list[int]], list[list[int]]]:
    """All cost vectors, and the vector before and the cost added for each vector behind a symbol and behind a block."""
    vectors, steps = [with_inserts([0, np.inf, np.inf, 0])], []
    for behind in vectors:  # grows while it is read
        steps.append([])
        for kind in range(KINDS):
            ahead = with_inserts([min(cost + behind[then] for _, cost, then in row_edits(state, kind)) for state in range(4)])
            least = min(ahead)
            ahead = tuple(cost - least for cost in ahead)
            if ahead not in vectors:
                vectors.append(ahead)
            steps[-1].append((vectors.index(ahead), least))
    one, added = (np.array([[step[i] for step in row] for row in steps]) for i in (0, 1))
    ahead, total = one, added
    for _ in range(BLOCK - 1):  # the last symbol of a block acts first
        total = (total[one] + added[:, :, None]).transpose(0, 2, 1).reshape(len(vectors), -1)
        ahead = ahead[one].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, one, added, ahead.tolist(), total.tolist()


@lru_cache(1 << 18)
def trace(behind: int, state: int, kinds: bytes) -> tuple[str, int]:
    """The edits of a few turns from a state on, and the state after them, given the vector behind them."""
    vectors, one, added, _, _ = tables()
    chain = [behind]
    for kind in reversed(kinds):
        chain.append(one[chain[-1], kind])
    letters = []
    for kind, ahead, after in zip(kinds, chain[:0:-1], chain[-2::-1]):
        costs = [cost + added[after, kind] for cost in vectors[ahead]]
        while True:
            options = {letter: then for letter, cost, then in row_edits(state, kind) if cost + vectors[after][then] == costs[state]}
            insert = INSERT + costs[DUE[state]] == costs[state]
            letter = "D" if "D" in options else "I" if insert else min(options)
            letters.append(letter)
            state = DUE[state] if letter == "I" else options[letter]
            if letter != "I":
                break
    return "".join(letters), state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The cost of the cheapest edits of a conversation, and one letter for each of them: Keep, Reassign, Delete or Insert."""
    vectors, one, added, ahead, total = tables()
    kinds = symbols.encode().translate(KIND_OF)
    lead = len(kinds) % BLOCK
    codes = np.frombuffer(kinds, np.uint8)[lead:].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)[::-1]
    vector, cost, behind = 0, 0, []
    for code in codes[::-1].tolist():
        behind.append(vector)
        cost += total[vector][code]
        vector = ahead[vector][code]
    behind.append(vector)
    for kind in reversed(kinds[:lead]):
        cost += int(added[vector, kind])
        vector = one[vector, kind]
    letters, state = [], START
    for at in range(lead - BLOCK, len(kinds), BLOCK):
        edits, state = trace(int(behind.pop()), state, kinds[max(at, 0):at + BLOCK])
        letters.append(edits)
    while state in (SYSTEM, USER):
        letters.append("I")
        state = DUE[state]
    return int(cost + vectors[vector][START]), "".join(letters)


@F.pandas_udf(REPORT)
def _cheapest_edits(symbols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(cheapest_edits, symbols)), columns=["cost", "audit"])


def turn_order() -> list[Column]:
    """How the turns of a conversation follow each other: by ``turn`` (null first), role and text.

    Texts that agree in their first 100 characters follow by their MD5.
    """
    return [F.col("turn"), F.col("role"), F.left("text", F.lit(100)), F.md5("text")]


def filled(turns: DataFrame) -> DataFrame:
    """The columns that count, with a space for a missing role or text."""
    space = F.lit(" ")
    return turns.select(group_key(F.col("conv_id")).alias("key"), "conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))


def audited(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and the cheapest edits.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``, and any other columns. The result has ``gaps`` in the numbering,
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts for its first fault), ``illegal`` neighbours,
    and ``cost`` and ``audit`` of the edits. A null ``conv_id`` is a conversation of its own. No turns give no rows.

    Long conversations are spread over tasks: turns are numbered by a sort of the whole table, and only
    their symbols, one letter for each turn as in ``audit``, come together in the end.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    fault = F.when(bare == "", 3).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    speaker = F.lit(3)
    for i, initial in enumerate(SPEAKERS):
        speaker = F.when(F.col("role").startswith(initial), i).otherwise(speaker)
    turn, role, start, digest = turn_order()
    marks = filled(turns).select("key", "conv_id", turn, role, start.alias("start"), digest.alias("digest"), speaker.alias("speaker"), fault.alias("fault"))
    placed = ranked(marks, "key", ["turn", "role", "start", "digest"]).drop("start")
    first = placed.groupBy("key", "role", "digest").agg(F.min("rank").alias("first"))
    seen = placed.join(first, ["key", "role", "digest"]).withColumn("fault", F.when((F.col("fault") < 3) & (F.col("rank") > F.col("first")), 2).otherwise(F.col("fault")))

    def in_order(place: str, letters: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, letters))), lambda s: s[letters]), "")

    lettered = seen.select("key", "rank", F.floor(F.col("rank") / SEGMENT).alias("segment"), F.char(65 + 4 * F.col("speaker") + F.col("fault")).alias("symbol"))
    segments = lettered.groupBy("key", "segment").agg(in_order("rank", "symbol").alias("symbols"))
    whole = segments.groupBy("key").agg(in_order("segment", "symbols").alias("symbols"))

    wide = "decimal(20,0)"
    numbering = placed.groupBy("key").agg(F.first("conv_id").alias("conv_id"), (
        F.max("turn").cast(wide) - F.min("turn").cast(wide) + 1 - F.count_distinct("turn")).try_cast("long").alias("gaps"))
    initials = F.translate("symbols", "ABCDEFGHIJKLMNOP", "ssssuuuuaaaaoooo")
    pairs = [F.size(F.split(initials, legal)) - 1 for legal in ("su", "ua", "au")]

    def count(letters: str) -> Column:
        return F.length(F.regexp_replace("symbols", f"[^{letters}]", "")).cast("long")

    return whole.join(numbering, "key").select(
        "conv_id", F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), count("DHLP").alias("blank"), count("CGKO").alias("duplicate"),
        count("BFJN").alias("truncated"), (F.length("symbols") - 1 - sum(pairs)).cast("long").alias("illegal"), _cheapest_edits("symbols").alias("edits")
    ).select("*", "edits.*").drop("edits")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``audits``: ``conv_id``, ``position``, ``role`` and ``text``.

    A conversation's edits are sorted ahead of its turns, so one pass applies them and holds a batch of rows at most.
    """
    texts = filled(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(group_key(F.col("conv_id")).alias("key"), "conv_id", "audit")
    rows = heads.unionByName(texts, allowMissingColumns=True).repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *turn_order())
    schema = StructType().add(turns.schema["conv_id"]).add("position", LongType()).add("role", StringType()).add("text", StringType())
    return rows.select("conv_id", "audit", "role", "text").mapInPandas(edited, schema)


def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns with the edits applied that stand ahead of each conversation."""
    conversation, letters, state, position = None, iter(()), START, 0
    out: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal position
        out.append((conversation, position, role, text))
        position += 1

    def insert_while_due() -> str | None:
        nonlocal state
        for letter in letters:
            if letter != "I":
                return letter
            state = DUE[state]
            put(ROLES[state], "")
        return None

    for batch in batches:
        ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
        for conv_id, audit, role, text in zip(ids, batch["audit"], batch["role"], batch["text"]):
            if isinstance(audit, str):
                insert_while_due()
                conversation, letters, state, position = conv_id, iter(audit), START, 0
                continue
            letter = insert_while_due()
            if letter == "K":
                state = FOLLOWS[state, SPEAKERS.index(role[0])]
                put(role, text)
            elif letter == "R":
                state = DUE[state]
                put(ROLES[state], text)
        yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])
        out.clear()
    insert_while_due()
    yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each conversation's lines ``role:text``, for turns as ``repaired`` gives them.

    A digest can't be computed in parts, but the lines stream through it and are never held together.
    """
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv_id, position, line in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["position"], batch["line"]):
                if position:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "digest"])
        if digest:
            yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "digest"])

    return rows.mapInPandas(digests, StructType().add(turns.schema["conv_id"]).add("digest", StringType()))
