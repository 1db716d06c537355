"""Identify the language of documents with a byte convolutional network.

Filters of two, three and four bytes slide over a window of text; the largest
response of each filter feeds a softmax over the languages. The network is
small and trained here, in numpy, on labelled texts. Whole texts are cut into
windows of one length, which are answered in batches and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 512
# Letters of the texts whose windows are in memory at once, but for one text.
TOGETHER = 1_000_000
UNKNOWN = "und"


@dataclass
class Network:
    """``kernels``: per width, the response of each filter to each byte at
    each offset (width x 256 x filters). ``dense`` and ``bias``: the softmax."""

    languages: list[str]
    kernels: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter, and where it was."""
        values, places = [], []
        for kernel in self.kernels:
            length = WINDOW - len(kernel) + 1
            response = kernel[0][windows[:, :length]]
            for offset in range(1, len(kernel)):
                response += kernel[offset][windows[:, offset : offset + length]]
            places.append(response.argmax(axis=1) if self.dense.flags.writeable else None)
            values.append(response.max(axis=1))
        return np.maximum(np.concatenate(values, axis=1), 0), places

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def cut_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of 256 bytes, A to Z lower-cased, the last row
    filled up with blanks."""
    text = text.lower()
    return np.frombuffer(text + b" " * (-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], rounds: int = 6, rate: float = 0.01, seed: int = 7) -> Network:
    """Minimize cross entropy with Adam over shuffled batches of 64 windows."""
    random = np.random.default_rng(seed)
    kernels = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    net = Network(languages, kernels, dense, np.zeros(len(languages), np.float32))
    weights = [*net.kernels, net.dense, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(windows))
        for begin in range(0, len(order), 64):
            picked = order[begin : begin + 64]
            pooled, places = net.pooled(windows[picked])
            error = net.chances(pooled)
            error[np.arange(len(picked)), labels[picked]] -= 1
            error /= len(picked)
            back = (error @ net.dense.T) * (pooled > 0)
            slopes = []
            for n, (width, place) in enumerate(zip(WIDTHS, places)):
                slope = np.zeros_like(kernels[n])
                part = back[:, n * FILTERS : (n + 1) * FILTERS]
                for offset in range(width):
                    seen = np.take_along_axis(windows[picked], place + offset, axis=1)
                    np.add.at(slope[offset], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            step += 1
            for w, slope, mean, square in zip(weights, [*slopes, pooled.T @ error, error.sum(axis=0)], means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    net.dense.flags.writeable = False
    return net


def fit(labelled: DataFrame, most_rows: int = 6_000, most_windows: int = 2) -> Network:
    """Train on rows (doc_id, text, lang), about ``most_rows`` of them at most,
    chosen by a hash of the id, with up to ``most_windows`` windows of each,
    spread over the text. Rows without a letter or a language are not used; if
    none are left, every text with a letter is ``und`` with score 1."""
    labelled = labelled.filter("text is not null and lang is not null")
    turn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.filter(turn < most_rows / max(labelled.count(), 1))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"]):
                if has_letter(text):
                    windows = cut_windows(text.encode())
                    chosen = np.unique(np.linspace(0, len(windows) - 1, most_windows).astype(int))
                    rows += [(windows[i].tobytes(), lang) for i in chosen]
            yield pd.DataFrame(rows, columns=["window", "lang"])

    picked = sample.select("text", "lang").mapInPandas(pick, "window binary, lang string").toPandas()
    picked = picked.sort_values(["lang", "window"])
    languages = sorted(set(picked["lang"]))
    if not languages:
        kernels = [np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS]
        return Network([UNKNOWN], kernels, np.zeros((len(WIDTHS) * FILTERS, 1), np.float32), np.zeros(1, np.float32))
    windows = np.frombuffer(b"".join(picked["window"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, picked["lang"].to_numpy(str)), languages)


def identify(documents: DataFrame, network: Network) -> DataFrame:
    """All columns of ``documents`` and ``language``: a struct of the predicted
    ``lang`` and its ``score``, the mean chance over the whole text's windows.
    NULL texts and texts without a letter are ``und`` with score 0."""

    def answer(texts: pd.Series) -> pd.DataFrame:
        known = [has_letter(t) for t in texts]
        answers = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        pieces = [cut_windows(t.encode()) for t, k in zip(texts, known) if k]
        if pieces:
            starts = np.cumsum([0, *map(len, pieces)])[:-1]
            windows = np.concatenate(pieces)
            chances = np.concatenate([network.chances(network.pooled(windows[i : i + BATCH])[0]) for i in range(0, len(windows), BATCH)])
            means = np.add.reduceat(chances, starts, axis=0) / np.array([[len(p)] for p in pieces])
            answers.loc[known, "lang"] = np.array(network.languages, object)[means.argmax(axis=1)]
            answers.loc[known, "score"] = np.minimum(means.max(axis=1), 1.0).astype(float)
        return answers

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts are answered together up to a number of letters.
            filled = batch.str.len().fillna(0).cumsum() // TOGETHER
            yield pd.concat([answer(part.reset_index(drop=True)) for _, part in batch.groupby(filled)] or [answer(batch)], ignore_index=True)

    # Spark repeats a deterministic function where its result is filtered.
    identified = F.pandas_udf(compute, "lang string, score double").asNondeterministic()
    return documents.withColumn("language", identified("text"))
