"""Repair of conversations against a search over all edits. The chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from millrace.llm import conversations

WELL_FORMED = re.compile("(s?(ua)+)?")


def by_search(symbols: str) -> tuple[int, str]:
    """Cost and edits from a shortest-path search over whole edit strings: the cheapest, then the first by alphabet."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        state = at, len(roles) % 2, roles[:1], roles[-1:]
        if at == len(symbols) and WELL_FORMED.fullmatch(roles):
            return cost, audit
        if state in done:
            continue
        done.add(state)
        options = [(5, "I", at, role) for role in "ua"]
        if at < len(symbols):
            speaker, fault = divmod(ord(symbols[at]) - 65, 4)
            options.append((2, "D", at + 1, ""))
            if fault < 2:
                options += [(5 * fault, "K", at + 1, "suao"[speaker])] + [(5 * fault + 1, "R", at + 1, role) for role in "ua"]
        for price, letter, then, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, audit + letter, then, roles + role))
    raise AssertionError


def test_cheapest_edits_equal_a_search_over_all_edits():
    pick = random.Random(5)
    for n in range(1500):
        symbols = "".join(pick.choice("AEIEIEIBFJMNCGHKL") for _ in range(n % 14))
        assert conversations.cheapest_edits(symbols) == by_search(symbols), symbols


def by_hand(rows):
    """Faults, edits and repaired transcript of one conversation, turn by turn."""
    rows = sorted(((turn, role or " ", text or (" " if text is None else "")) for turn, role, text in rows), key=lambda r: (r[0] is not None, r))
    seen, symbols, faults = set(), "", []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = 3 if not bare else 2 if (role, text) in seen else 0 if bare[-1] in ".!?" else 1
        seen.add((role, text))
        symbols += chr(65 + 4 * ("sua".find(role[0]) % 4) + fault)
        faults.append(fault)
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = by_search(symbols)
    lines, left = [], iter(rows)
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (0, "", "")
        if letter in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    return gaps, *(faults.count(fault) for fault in (3, 2, 1)), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def test_audits_and_repaired_turns_of_random_conversations(spark, monkeypatch):
    """Also with conversations longer than a segment, nulls in each column, repeated rows and ties of turns."""
    monkeypatch.setattr(conversations, "SEGMENT", 3)
    pick, chats = random.Random(2), defaultdict(list)
    for conv_id in [None, *range(60)]:
        for turn in range(pick.choice([1, 2, 5, 9, 40])):
            row = (pick.choice([turn, turn, turn, turn + 3, None]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                   pick.choice([f"Line {turn}.", f"Line {turn}.\n", "Again!", "no end", "", " \t", None, "Wirklich?", "x" * 300]))
            chats[conv_id] += [row] * pick.choice([1, 1, 1, 2])
    rows = [(conv_id, *row, 0, "a") for conv_id, chat in chats.items() for row in chat]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank int, audit string").repartition(5)
    audits = conversations.audited(turns).checkpoint()
    digests = {r.conv_id: r.digest for r in conversations.transcript_digests(conversations.repaired(turns, audits)).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in audits.collect()}
    assert found == {conv_id: by_hand(chat) for conv_id, chat in chats.items()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = conversations.audited(none)
    assert audits.count() == 0 and conversations.transcript_digests(conversations.repaired(none, audits)).count() == 0
