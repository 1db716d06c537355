"""Score documents for toxicity with boosted trees over a few dense features.

The lexicon is learned: words that occur in toxic documents far more often
than chance allows. A text is described by how densely it uses them, alone,
near a second-person pronoun or spelled with digits and signs, and by its
capitals and punctuation. Gradient-boosted trees turn this into a margin, and
an isotonic fit on rows the trees have not seen turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import stored

# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
NEAR = 4
# Digits and signs that stand for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"[^\W_](?:[\w@$!*]*\w)?")
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARKS = re.compile(r"[!?*#$%&@]")
FEATURES = 8


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The eight features of a whole text; zeros for NULL and blank texts."""
    text = text or ""
    lowered = _WORD.findall(text.lower())
    count = len(lowered)
    if not count:
        return [0.0] * FEATURES
    hits = [i for i, w in enumerate(lowered) if w in lexicon]
    disguised = sum(1 for w in set(lowered) if not w.isalpha() and w.translate(DISGUISES) in lexicon)
    near = sum(1 for i in hits if not SECOND_PERSON.isdisjoint(lowered[max(0, i - NEAR) : i + NEAR + 1]))
    return [
        math.log1p(len(hits)),
        1000 * len(hits) / count,
        len({lowered[i] for i in hits}),
        near / count,
        disguised,
        len(_CAPITAL.findall(text)) / len(text),
        len(_MARKS.findall(text)) / len(text),
        math.log1p(count),
    ]


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Words whose share of toxic documents can't be chance, from rows (text,
    toxic). The bar rises with the number of words tried."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, int(toxic)) for text, toxic in zip(batch["text"], batch["toxic"]) for w in set(_WORD.findall((text or "").lower()))]
            words = pd.DataFrame(rows, columns=["word", "toxic"])
            yield words.groupby("word")["toxic"].agg(["sum", "count"]).reset_index().set_axis(["word", "toxic", "seen"], axis=1)

    rate, rows = labelled.agg(F.avg("toxic"), F.count("*")).first()
    if not rows or not 0 < rate < 1:
        return frozenset()
    counts = labelled.mapInPandas(seen, "word string, toxic long, seen long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    share = F.col("toxic") / F.col("seen")
    clean = F.greatest(F.lit(1e-9), 1 - share)
    evidence = F.col("seen") * (share * F.log(share / rate) + (1 - share) * F.log(clean / (1 - rate)))
    bar = math.log(1000 * max(rows, 100))
    found = counts.filter((F.col("toxic") >= 3) & (share > 0.5)).filter(evidence > bar).select("word")
    return frozenset(r["word"] for r in found.collect())


@dataclass(frozen=True)
class Model:
    """Trees as arrays (feature, threshold per inner node; value per leaf),
    and the steps of the calibration."""

    lexicon: frozenset[str]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    margins: np.ndarray
    chances: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(margin(self.trees, rows), self.margins, self.chances)


def margin(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows))
    for feature, threshold, value in trees:
        node = np.zeros(len(rows), int)
        while (inner := node < len(feature)).any():
            at = node[inner]
            node[inner] = 2 * at + 1 + (rows[inner, feature[at]] > threshold[at])
        total += value[node - len(feature)]
    return total


def boost(rows: np.ndarray, labels: np.ndarray, count: int = 40, depth: int = 3, rate: float = 0.3) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Gradient-boosted trees for log loss, with splits at up to 32 quantiles."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in rows.T]
    trees, total = [], np.zeros(len(rows))
    for _ in range(count):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - chance, chance * (1 - chance) + 1e-6
        inner = 2**depth - 1
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), int)
        for at in range(inner):
            here = node == at
            g, h = gradient[here], curvature[here]
            best = g.sum() ** 2 / (h.sum() + 1) + 1e-6
            for f, column in enumerate(rows[here].T):
                bins = np.searchsorted(cuts[f], column)
                left_g = np.cumsum(np.bincount(bins, g, len(cuts[f]) + 1))[:-1]
                left_h = np.cumsum(np.bincount(bins, h, len(cuts[f]) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
                if len(gain) and gain.max() > best:
                    best, feature[at], threshold[at] = gain.max(), f, cuts[f][gain.argmax()]
            node[here] = 2 * at + 1 + (rows[here, feature[at]] > threshold[at])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + 1)
        trees.append((feature, threshold, value))
        total += value[leaf]
    return trees


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: pools neighbours until the chance of label 1 rises
    with the margin. Each block counts half a row of either label besides."""
    blocks: list[list[float]] = []
    for m in np.unique(margins):
        own = labels[margins == m]
        blocks.append([m, m, own.sum(), len(own)])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            low, last = blocks.pop(-2), blocks[-1]
            last[0], last[2], last[3] = low[0], last[2] + low[2], last[3] + low[3]
    ends = [(m, (ones + 0.5) / (n + 1)) for low, high, ones, n in blocks for m in (low, high)]
    return np.array([m for m, _ in ends]), np.maximum.accumulate([c for _, c in ends])


def sample_rows(documents: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``text``, ``toxic`` and ``calibrates`` (every fourth) of about
    ``most_rows`` labelled documents, chosen by a hash of the id; stored.

    The labels are sampled before they meet the texts, so they can be broadcast
    and no text is shuffled."""

    def turn(purpose: str) -> Column:
        return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(purpose)), F.lit(1 << 20)) / float(1 << 20)

    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    chosen = labels.filter(turn("sample") < most_rows / max(labels.count(), 1))
    texts = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    return stored(texts.select("text", "toxic", (turn("calibration") < 0.25).alias("calibrates")), "toxicity-sample")


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Model:
    """Fit on the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id,
    toxic) marks, about ``most_rows`` of them at most. Rows without text or
    label are not used. The calibration uses rows from which neither lexicon
    nor trees have learned."""
    sample = sample_rows(documents, labels, most_rows)
    lexicon = learn_lexicon(sample.filter("not calibrates"))
    described = describe(sample, lexicon, "toxic int, calibrates boolean").toPandas()
    unseen = described["calibrates"].to_numpy(bool)
    if described["toxic"][~unseen].nunique() < 2 or not unseen.any():
        chance = float(described["toxic"].mean()) if len(described) else 0.0
        return Model(lexicon, [], np.zeros(1), np.array([chance]))
    rows = np.array(sorted([*x, u, toxic] for x, u, toxic in zip(described["features"], unseen, described["toxic"])))
    rows, unseen, marks = rows[:, :-2], rows[:, -2] == 1, rows[:, -1]
    trees = boost(rows[~unseen], marks[~unseen])
    return Model(lexicon, trees, *calibrate(np.round(margin(trees, rows[unseen]), 3), marks[unseen]))


def describe(documents: DataFrame, lexicon: frozenset[str], kept: str) -> DataFrame:
    """The ``kept`` columns (as a schema) and ``features`` of each text."""
    names = [c.split()[0] for c in kept.split(", ")]

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[names].assign(features=[features(t, lexicon) for t in batch["text"]])

    return documents.select(*names, "text").mapInPandas(compute, f"{kept}, features array<double>")


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row, from its text alone.
    NULL and blank texts are scored as texts without any feature."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(t, model.lexicon) for t in texts]).reshape(-1, FEATURES)
            yield pd.Series(model.score(rows))

    return documents.select("doc_id", F.pandas_udf(compute, "double")("text").alias("score"))
