import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm import subword_lm

# A made-up vocabulary; a blank begins a word.
WEIGHTS = {b" ": 1.0, b" a": 3.0, b"a": 2.0, b"b": 1.0, b"ab": 2.0, b"ba": 1.0, b" ab": 4.0, b"bab": 0.5}


def spellings(word):
    """All ways to cut a word into pieces, as lists."""
    if not word:
        return [[]]
    return [[word[:i], *rest] for i in range(1, len(word) + 1) if word[:i] in WEIGHTS for rest in spellings(word[i:])]


def chance(pieces):
    return math.prod(WEIGHTS[p] / sum(WEIGHTS.values()) for p in pieces)


def test_lattice_sums_over_all_spellings():
    lattice = subword_lm.Lattice(subword_lm.pieces_with_logs(WEIGHTS))
    uses = Counter()
    for times, word in enumerate([b" abab", b" ababba", b" a", b" abba", b" abab", b" b"], start=1):
        ways = spellings(word)
        total = sum(map(chance, ways))
        assert lattice.spell(word, times) == pytest.approx(math.log(total))
        for way in ways:
            for piece in way:
                uses[piece] += times * chance(way) / total
    lattice.go_back(0)
    assert dict(lattice.uses) == pytest.approx(dict(uses))
    assert lattice.spell(b" x") == -math.inf


def scored(documents, learned):
    counts = subword_lm.count_words(documents, learned)
    model = subword_lm.fit(counts, documents.filter(learned).count(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return model, subword_lm.score(documents, subword_lm.score_words(counts, model), model)


def test_scores_of_odd_documents(spark, monkeypatch, odd_documents, odd_rows, no_documents):
    # With a higher bar, rows meet most words in the join.
    monkeypatch.setattr(subword_lm, "FREQUENT", 0.01)
    model, scores = scored(odd_documents, F.col("doc_id") % 5 != 0)
    counts = Counter()
    for doc_id, text, *_ in odd_rows:
        if doc_id % 5:
            counts.update([*(text or "").encode().lower().split(), None])
    assert model.tokens == counts.total()
    expected = []
    for doc_id, text, *_ in odd_rows:
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for t in tokens)
        expected.append((doc_id, len(tokens), sum(t in counts for t in tokens), round(base, 6)))
    rows = scores.collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == sorted(expected)
    assert all(-math.inf < r["score"] < 0 for r in rows)
    model, scores = scored(no_documents, F.lit(True))
    assert scores.count() == 0 and model.tokens == 0
    _, scores = scored(odd_documents, F.lit(False))
    assert {r["n_known"] for r in scores.collect()} == {0}


def test_words_like_the_training_words_are_likelier(spark):
    stems, ends = "tion ment hous gard wond ling".split(), "ing ed er s ful less".split()
    # Every stem and end occurs, but no text learned from holds "garding".
    known = [s + t + e for s in stems for t in stems for e in ends]
    rows = [(i, " ".join(known[i::7])) for i in range(7)] + [(100, "mentgarding lingwonded"), (101, "gnidragtnem dednowgnil")]
    _, scores = scored(spark.createDataFrame([(i, " ".join(w for w in t.split() if i > 99 or w not in ("mentgarding", "lingwonded"))) for i, t in rows], "doc_id long, text string"), F.col("doc_id") < 100)
    found = {r["doc_id"]: r["score"] for r in scores.collect()}
    assert found[100] > found[101] + 3
