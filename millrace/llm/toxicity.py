"""Toxicity of whole texts by maximum-scoring segments.

Every word has a log-odds score: how much likelier documents that hold it are to be toxic.
The counts of rare words lean on those of their stems, and these on the overall rate
(Dirichlet priors). One pass over a text finds all its maximal scoring segments. How
high segments get in clean texts by chance follows an extreme-value distribution of their score and the
text's length; what exceeds it is a toxic passage. The passages' significance adds up to
the document's, which a logistic curve turns into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq
from weakref import proxy

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from millrace.llm.columns import free_names
from millrace.llm.words import Memory

STEMS = (4, 5, 6)
PRIOR = 1.0
DRIFT = 0.5
GROWTHS = np.linspace(0.05, 3.0, 60)
SEED = 1
# any character that str.split does not take for white space
NOT_BLANK = r"(?U)[^\s\x1c-\x1f]"
_other = re.compile(r"[\W_]+").sub


def units(token: str) -> list[str]:
    """What a token is scored by: its stems from short to long (marked with ``*``), then its word."""
    word = _other("", token)
    return [word[:n] + "*" for n in STEMS if len(word) > n] + [word] if word else []


@dataclass
class Toxicity:
    """Counts of labelled documents by unit, and what was fitted on them."""

    counts: dict[str, tuple[int, int]]
    rate: float
    growth: float = 1.0
    chance: float = 0.0
    curve: tuple[float, float] = (0.0, 1.0)
    scores: Memory = field(init=False, repr=False)

    def __post_init__(self):
        model = proxy(self)  # no cycle, so that a worker frees a model as soon as it is done with it
        self.scores = Memory(lambda token: model.score(token))

    def __reduce__(self):
        return Toxicity, (self.counts, self.rate, self.growth, self.chance, self.curve)

    def score(self, token: str, label: int | None = None) -> float:
        """Log-odds of a token, less the drift that keeps ordinary text below zero.

        With ``label``, the counts are those without the scored document itself.
        """
        share = self.rate
        for unit in units(token):
            n, toxic = self.counts.get(unit, (0, 0))
            if label is not None and n:
                n, toxic = n - 1, toxic - label
            share = (toxic + PRIOR * share) / (n + PRIOR)
        share = min(max(share, 1e-6), 1 - 1e-6)
        return math.log(share / (1 - share)) - math.log(self.rate / (1 - self.rate)) - DRIFT

    def token_scores(self, text: str | None, label: int | None = None) -> np.ndarray:
        """The scores of a text's tokens in order. One that only repeats the token before it is no new evidence."""
        tokens = (text or "").lower().split()
        scores = self.scores if label is None else {t: self.score(t, label) for t in set(tokens)}
        found = np.fromiter(map(scores.__getitem__, tokens), np.float64, len(tokens))
        found[1:][np.fromiter(map(eq, tokens[1:], tokens), bool, max(0, len(tokens) - 1))] = -DRIFT
        return found

    def significance(self, segments: list[float], n: int) -> float:
        """The summed surprise (negative log of the expected number by chance) of all significant segments."""
        return sum(max(0.0, self.growth * s - self.chance - math.log(n)) for s in segments)

    def probability(self, surprise: float) -> float:
        a, b = self.curve
        return 1 / (1 + math.exp(-min(max(a + b * math.log1p(surprise), -30), 30)))

    def rate_text(self, text: str | None) -> tuple[float, int]:
        """The probability that a text is toxic, and its number of toxic passages."""
        scores = self.token_scores(text)
        found = [s for _, _, s in segments(scores)]
        passages = sum(self.significance([s], len(scores)) > 0 for s in found)
        return self.probability(self.significance(found, len(scores))), passages


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` from left to right, in linear time.

    Only positive scores are visited. ``link[k]`` is the last earlier candidate that starts from a
    lower running total than candidate k, so no candidate is looked at twice for one position.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    link: list[int] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, totals[at], totals[at + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = link[j]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
            j = link[j]
            del link[len(found):]
        found.append((start, at + 1, low, high))
        link.append(j)
    return [(start, end, float(high - low)) for start, end, low, high in found]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly smoothed logistic fit by Newton's method."""
    design, w, ridge = np.stack([np.ones_like(x), x], 1), np.zeros(2), np.array([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.diag(ridge), design.T @ (y - p) - ridge * w)
        w = w + np.clip(step, -5, 5)
    return float(w[0]), float(max(w[1], 1e-6))


def labelled_units(batches: Iterator[pd.DataFrame], texts_at_once: int = 100) -> Iterator[pd.DataFrame]:
    """A row for each different unit of each text, a few texts at a time, as a whole batch may have millions."""
    for batch in batches:
        for at in range(0, len(batch), texts_at_once):
            some = batch.iloc[at:at + texts_at_once]
            made = [(unit, label) for text, label in zip(some["text"], some["label"])
                    for unit in {u for token in set((text or "").lower().split()) for u in units(token)}]
            yield pd.DataFrame(made, columns=["unit", "label"])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", sample_rows: int = 20_000, least_documents: int = 2,
        id: str | None = None) -> Toxicity:
    """Fit on labelled texts (label 0 or 1; rows with another or no label are left out, and so are null and blank texts).

    At most about ``sample_rows`` rows are used, which bounds the model. They are chosen by a hash of ``id``
    and text, so every run takes the same ones; without ``id``, each row is drawn by itself.
    Units found in fewer than ``least_documents`` texts are left out, as their stems tell enough. Without
    both labels in the sample, nothing is known and every text gets the share of toxic ones.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(text).rlike(NOT_BLANK))
    share = min(1.0, sample_rows / max(1, rows.count()))
    draw = F.rand(SEED) if id is None else F.pmod(F.xxhash64(id, text), F.lit(1 << 30)) / (1 << 30)
    rows = rows.where(draw < share).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).checkpoint()
    sizes = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    total, toxic = sum(sizes.values()), sizes.get(1, 0)
    model = Toxicity({}, min(max(toxic / max(total, 1), 1e-3), 1 - 1e-3))
    if not 0 < toxic < total:
        return Toxicity({}, model.rate, curve=(math.log(model.rate / (1 - model.rate)), 0.0))

    counts = (rows.mapInPandas(labelled_units, "unit string, label int").groupBy("unit")
              .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
              .where((F.col("n") >= least_documents) & ((F.col("toxic") > 0) | (F.col("n") >= 5 * least_documents))))
    model = Toxicity({r[0]: (r[1], int(r[2])) for r in counts.collect()}, model.rate)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for text, label in zip(batch["text"], batch["label"]):
                scores = shared.value.token_scores(text, int(label))
                made.append((label, len(scores), [s for _, _, s in segments(scores)],
                             [float(np.exp(g * scores).sum()) for g in GROWTHS] if label == 0 else []))
            yield pd.DataFrame(made, columns=["label", "n", "segments", "sums"])

    scored = rows.mapInPandas(chances, "label int, n int, segments array<double>, sums array<double>").where("n > 0").checkpoint()
    sums = scored.select("n", F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s") / F.sum("n")).collect()
    # the growth rate at which e^(rate * score) averages one over clean text
    means = np.array([m for _, m in sorted(map(tuple, sums))])
    below = np.flatnonzero(means <= 1)
    growth = float(GROWTHS[below[-1]]) if len(below) else float(GROWTHS[0])
    table = [(r.label, r.n, r.segments) for r in scored.select("label", "n", "segments").toLocalIterator()]
    highest = [growth * max(s) - math.log(n) for label, n, s in table if label == 0 and s]
    model = Toxicity(model.counts, model.rate, growth, float(np.mean(highest)) - 0.5772 if highest else 0.0)
    x = np.log1p([model.significance(s, n) for _, n, s in table])
    return Toxicity(model.counts, model.rate, model.growth, model.chance, _logistic(x, np.array([float(r[0]) for r in table])))


def rate_toxicity(docs: DataFrame, model: Toxicity, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (probability of being toxic) and ``passages`` (toxic passages) of each whole text.

    Null and empty texts get a score too, that of a text without any toxic passage. Input
    columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rated(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.rate_text(t) for t in texts], columns=["score", "passages"])

    own, [result] = [c for c in docs.columns if c.lower() not in ("score", "passages")], free_names(docs, "_rated")
    return docs.select(*own, F.pandas_udf(rated, "score double, passages int")(F.col(text)).alias(result)).select(*own, f"{result}.*")
