"""Exact token counts for every prefix of a text, without encoding any prefix again.

A BPE encoding is valid exactly if each token and each pair of neighbours is what BPE makes
of them alone. So the encoding of a prefix is that of a shorter prefix plus one token, and
one pass from left to right stores for each prefix its last token and its token count.
Truncation and budget questions are then look-ups.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from millrace.llm.columns import free_names
from millrace.llm.words import Memory

SPACE = "▁"
NO_PIECE = float("-inf")  # below the score of every piece
_parts = re.compile(" +[^ ]*").findall


class PrefixCounter:
    """Prefix counts for a BPE piece model with byte fallback and no text normalisation.

    No piece of such a model has a space behind another character, so tokens never cross into
    the next run of spaces and each such part is counted alone.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.score = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in usual}
        if any(" " in p.lstrip(" ") for p in self.score) or model.encode("ﬁ  a", out_type=str)[-2:] != [SPACE, SPACE + "a"]:
            raise ValueError("only models without normalisation and without spaces inside pieces can be counted by parts")
        self.longest = max(map(len, self.score))
        self.stable = Memory(lambda pair: self._merge(pair[0] + pair[1]) == [t for t in pair if t])
        self.packed = Memory(self._packed)
        self.marks = "".join(m for m in ".,;:!?" if not any(a.isalpha() and b == m for p in self.score for a, b in zip(p, p[1:])))
        self.breaks = not any("\n" in p for p in self.score)

    def _merge(self, text: str) -> list[str]:
        """BPE of a few characters."""
        run = list(text)
        while True:
            scores = [self.score.get(a + b, NO_PIECE) for a, b in zip(run, run[1:])]
            best = max(scores, default=NO_PIECE)
            if best == NO_PIECE:
                return run
            i = scores.index(best)
            run[i:i + 2] = [run[i] + run[i + 1]]

    def _packed(self, part: str) -> bytes:
        """The counts of a part's prefixes, put together where no piece crosses a line break or the border to closing marks."""
        word, pieces = part.rstrip(self.marks) if self.marks else part, [part]
        if self.breaks and "\n" in part:
            pieces = [p for p in re.split("(\n)", part) if p]
        elif len(word) < len(part) and word[-1:].isalpha():
            pieces = [word, part[len(word):]]
        if len(pieces) == 1:
            return array("I", self.part_counts(part)[1:]).tobytes()
        counts = array("I")
        for piece in pieces:
            before = counts[-1] if counts else 0
            own = [1] if piece == "\n" else array("I", self.packed[piece])
            counts.extend([before + n for n in own])
        return counts.tobytes()

    def part_counts(self, part: str) -> list[int]:
        """Token counts of the prefixes of one part, from the empty one on.

        Only one token fits at the end of a prefix. Most often it is the last token of the prefix before with
        one more character, so this is tried first, then all tokens from the shortest on.
        """
        n, score, stable = len(part), self.score, self.stable
        counts, last = [0] * (n + 1), [""] * (n + 1)
        for end in range(1, n + 1):
            start = end - 1 - len(last[end - 1])
            token = part[start:end]
            if token not in score or not stable[last[start], token]:
                for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                    token = part[start:end]
                    if (token in score or start == end - 1) and stable[last[start], token]:
                        break
            counts[end] = counts[start] + (1 if token in score else len(token.encode()))
            last[end] = token
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """``result[i]`` is the number of tokens of ``text[:i]``, for i from 0 to the length."""
        if not text:
            return np.zeros(1, np.int64)
        packed = list(map(self.packed.__getitem__, self._cut(text)))
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        counts = np.frombuffer(b"".join(packed), np.uint32).astype(np.int64)
        totals = counts[np.cumsum(lengths) - 1]
        counts += np.repeat(np.cumsum(totals) - totals, lengths)
        counts[0] = 0  # the first space stands before the text
        return counts

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        return int(self.prefix_counts(text)[-1])

    def count_and_fit(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens of the whole text, and how many of its characters fit into ``budget`` tokens."""
        counts = self.prefix_counts(text)
        return int(counts[-1]), len(text) if counts[-1] <= budget else int(np.flatnonzero(counts <= budget)[-1])

    def longest_prefix(self, text: str, budget: int) -> int:
        """How many characters of ``text`` fit into ``budget`` tokens."""
        return self.count_and_fit(text, budget)[1]

    @staticmethod
    def _cut(text: str) -> list[str]:
        return _parts(" " + text.replace(SPACE, " ")) if text else []


@lru_cache(maxsize=2)
def load(path: str) -> PrefixCounter:
    """The counter of a model file, made once in each worker."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fitting_chars``, the
    length of the longest prefix with at most ``limit`` tokens.

    A null text counts as empty. Input columns named like a result are replaced. ``model`` is the
    path of the model file, present on every executor.
    """
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter, rows = load(model), []
        for text in texts.fillna(""):
            n, fitting = counter.count_and_fit(text, limit)
            rows.append((len(text.encode()), n, n > limit, fitting))
        return pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    made = F.pandas_udf(counts, "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")(F.col(text))
    own, [result] = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit", "fitting_chars")], free_names(docs, "_made")
    return docs.select(*own, made.alias(result)).select(*own, f"{result}.*")
