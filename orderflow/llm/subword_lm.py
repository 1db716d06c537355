"""Score texts with a subword lattice under a unigram vocabulary.

A word can be spelled with the pieces of an existing vocabulary in many ways.
Its probability is the sum over all of them, found in log space by a forward
pass over the places between its bytes. The words of the training texts join
the vocabulary: each is one more way to spell itself. No piece crosses words,
so a text's probability is the product over its words and its end.

How likely each piece is starts from its rank in the vocabulary file and is
fitted to the training words by expectation maximization.

Every distinct word is counted and spelled once, however often it occurs.
Frequent words, whose number is bounded, are sent to every task; texts meet
the others in a join. No word or text is gathered in one task.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, inf, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderflow.llm.shared import stored

# Marks the beginning of a word in vocabulary files; here it is a blank.
WORD_START = "▁"
# The part of a count that a training word gives up to words not seen yet.
DISCOUNT = 0.75
# A word is frequent if it makes up this part of all training tokens or more.
FREQUENT = 1e-5


def pieces_with_logs(weights: dict[bytes, float]) -> dict[bytes, float]:
    """The natural log of each piece's share of all weights. Ends of pieces
    that are no pieces themselves are listed with minus infinity."""
    total = sum(weights.values())
    logs = {piece: math.log(weight / total) for piece, weight in weights.items()}
    for piece in weights:
        for begin in range(1, len(piece)):
            logs.setdefault(piece[begin:], -inf)
    return logs


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces and first weights from a SentencePiece file: 1 / (10 + rank), and
    far less for single bytes, with which any word can be spelled."""
    model = SentencePieceProcessor(model_file=path)
    weights = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace(WORD_START, " ").encode()
        special = model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        if not special and b" " not in piece[1:] and piece == piece.lower():
            weights[piece] = 1 / (10 - model.get_score(i))
    return weights


class Lattice:
    """Spells one word after the other. Places that a word shares with the one
    before it are kept, so sorted words cost little more than their new ends.

    ``forward[i]`` is the log probability of the first i bytes, ``arcs[i]``
    holds the pieces that end there, and ``open_uses[i]`` how often words went
    through that place whose pieces are not counted in ``uses`` yet."""

    def __init__(self, logs: dict[bytes, float]):
        self.logs, self.word, self.uses = logs, b"", defaultdict(float)
        self.forward, self.arcs, self.open_uses = [0.0], [[]], [0.0]

    def spell(self, word: bytes, times: float = 0) -> float:
        """The log probability of ``word``; counts its pieces ``times``."""
        shared, most = 0, min(len(word), len(self.word))
        while shared < most and word[shared] == self.word[shared]:
            shared += 1
        self.go_back(shared)
        self.word = word
        for end in range(shared + 1, len(word) + 1):
            total, arcs = -inf, []
            for begin in range(end - 1, -1, -1):
                piece = self.logs.get(word[begin:end])
                if piece is None:
                    break
                if piece != -inf:
                    through = self.forward[begin] + piece
                    low, high = (total, through) if through > total else (through, total)
                    total = high + log1p(exp(low - high))
                    arcs.append((begin, through))
            self.forward.append(total)
            self.arcs.append(arcs)
            self.open_uses.append(0.0)
        self.open_uses[-1] += times
        return self.forward[-1]

    def go_back(self, place: int) -> None:
        """Leave all later places, counting the pieces that led to them."""
        while len(self.forward) > place + 1:
            total, arcs, times = self.forward.pop(), self.arcs.pop(), self.open_uses.pop()
            if times:
                for begin, through in arcs:
                    share = times * exp(through - total)
                    self.open_uses[begin] += share
                    self.uses[self.word[begin : len(self.forward)]] += share


def count_words(documents: DataFrame, learned: Column) -> DataFrame:
    """Every distinct ``word`` (as bytes) of all documents and ``n``, how often
    it occurs in those that ``learned`` selects; stored in sorted runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, other = Counter(), set()
            for text, learn in zip(batch["text"], batch["learned"]):
                words = text.as_py().lower().split()
                found.update(words) if learn.as_py() else other.update(words)
            new = list(other.difference(found))
            yield pa.record_batch([pa.array([*found, *new], pa.binary()), pa.array([*found.values(), *[0] * len(new)], pa.int64())], ["word", "n"])

    texts = documents.select(F.col("text").cast("binary").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = texts.filter("text is not null").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counts.sortWithinPartitions("word"), "word-counts")


@dataclass(frozen=True)
class Model:
    """Log probabilities of pieces, and counts over the training texts: tokens
    with one end per text, distinct words, and texts."""

    logs: dict[bytes, float]
    tokens: int
    words: int
    texts: int

    def word_scores(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of words from their counts and spellings."""
        left = (0.5 + DISCOUNT * self.words) / (self.tokens + 1)
        own = np.log(np.where(counts > 0, counts - DISCOUNT, 1) / (self.tokens + 1))
        spelled = spelled + math.log(left)
        return np.where(counts > 0, np.logaddexp(own, spelled), spelled) / math.log(10)

    @property
    def end_score(self) -> float:
        return math.log10((self.texts + 0.5) / (self.tokens + 1))

    def base_scores(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of tokens by their counts alone, 0.1 added to each."""
        distinct = self.words + (self.texts > 0)
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (distinct + 1)))


def fit(counts: DataFrame, texts: int, vocabulary: str, rounds: int = 2) -> Model:
    """Fit the pieces of the file ``vocabulary`` to the counted training words.

    Each distinct word counts once, since what has to be spelled later are
    mostly words not seen before. Tasks return one row per piece."""
    weights = read_pieces(vocabulary)
    known = counts.filter("n > 0")
    tokens, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    for _ in range(rounds if distinct else 0):
        logs = pieces_with_logs(weights)

        def use(batches: Iterator[pd.DataFrame], logs: dict[bytes, float] = logs) -> Iterator[pd.DataFrame]:
            lattice = Lattice(logs)
            for batch in batches:
                for word in batch["word"]:
                    lattice.spell(b" " + word, 1)
            lattice.go_back(0)
            yield pd.DataFrame({"piece": list(lattice.uses), "uses": list(lattice.uses.values())})

        # Rounded, so that the sums don't depend on the order of tasks.
        uses = known.select("word").mapInPandas(use, "piece binary, uses double").select("piece", F.col("uses").cast("decimal(28,6)").alias("uses"))
        found = {bytes(r["piece"]): float(r["uses"]) for r in uses.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
        weights = {piece: found.get(piece, 0.0) + 0.01 for piece in weights}
    return Model(pieces_with_logs(weights), tokens + texts, distinct, texts)


def score_words(counts: DataFrame, model: Model) -> DataFrame:
    """``word``, ``n``, ``base`` and ``score`` of every counted word; stored."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(model.logs)
        for batch in batches:
            spelled = np.array([lattice.spell(b" " + word) for word in batch["word"]], float)
            n = batch["n"].to_numpy()
            yield batch.assign(base=model.base_scores(n), score=model.word_scores(n, spelled))

    return stored(counts.mapInPandas(compute, "word binary, n long, base double, score double"), "word-scores")


def score(documents: DataFrame, scored_words: DataFrame, model: Model) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those that the training texts hold), and the log10
    probabilities ``base_score`` and ``score`` of the whole text.

    NULL and blank texts consist of their end alone. Rows are told apart by
    their place in the table, so ids may be NULL or repeated."""
    least = max(1, math.ceil(FREQUENT * model.tokens))
    frequent = {bytes(r["word"]): (r["base"], r["score"]) for r in scored_words.filter(F.col("n") >= least).collect()}
    end = (float(model.base_scores(np.array([model.texts]))[0]), model.end_score)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rare = [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                words = Counter((text.as_py() or b"").lower().split())
                tokens, known, base, total = 1, int(model.texts > 0), *end
                for word, times in words.items():
                    tokens += times
                    if found := frequent.get(word):
                        known, base, total = known + times, base + times * found[0], total + times * found[1]
                    else:
                        rare.append((row, word, times))
                # No word begins with a blank: this key joins with nothing.
                own.append((b" %d" % row, tokens, known, base, total))
            rows, words, times = zip(*rare) if rare else ((), (), ())
            keys, tokens, known, base, total = zip(*own) if own else ((),) * 5
            empty = [None] * len(rare)
            yield pa.record_batch(
                [
                    pa.array([*batch["row"].to_pylist(), *rows], pa.int64()),
                    pa.concat_arrays([batch["doc_id"], pa.nulls(len(rare), batch["doc_id"].type)]),
                    pa.array([*keys, *words], pa.binary()),
                    pa.array([*[0] * len(own), *times], pa.int64()),
                    pa.array([*tokens, *empty], pa.int64()),
                    pa.array([*known, *empty], pa.int64()),
                    pa.array([*base, *empty], pa.float64()),
                    pa.array([*total, *empty], pa.float64()),
                ],
                ["row", "doc_id", "word", "times", "tokens", "known", "base_part", "score_part"],
            )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    parts = rows.mapInArrow(
        look_up, f"row long, doc_id {id_type}, word binary, times long, tokens long, known long, base_part double, score_part double"
    )
    joined = parts.join(scored_words.filter(F.col("n") < least), "word", "left")
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("tokens").alias("n_tokens"),
            F.sum(F.coalesce("known", F.when(F.col("n") > 0, F.col("times")), F.lit(0))).alias("n_known"),
            F.sum(F.coalesce("base_part", F.col("times") * F.col("base"))).alias("base_score"),
            F.sum(F.coalesce("score_part", F.col("times") * F.col("score"))).alias("score"),
        )
        .drop("row")
    )
