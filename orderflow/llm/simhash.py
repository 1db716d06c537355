"""Group near-duplicate documents by SimHash with a binary trie self-join.

A fingerprint is a path of 64 steps in a binary trie. The join walks pairs of
trie nodes of equal depth together, counts the bits in which their paths
differ, and drops a pair once it has more than the budget allows. Two
fingerprints within a budget of two agree in at least one of three runs of 21
bits. The walk is therefore made in three turned copies of the trie, each
turned so that another run comes first, and starts at the nodes below it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import stored

RUN = 21
# Depths at which node pairs meet; a node has at most 2**8 children.
DEPTHS = (21, 28, 35, 42, 49, 56, 64)
SEED = 42


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text over its word shingles, repeats counted.

    A to Z are lower-cased. Fewer words than a shingle count as one; no words
    give zero. A bit is set if it is set in over half the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``code`` (the fingerprint as a signed long) per
    row."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    compute = F.pandas_udf(compute, "long")
    return documents.select(*keep, compute(F.col("text").cast("binary")).alias("code"))


def _turned(code: Column, bits: int) -> Column:
    return code if bits == 0 else F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, 64 - bits))


def _node(code: Column, depth: int) -> Column:
    return code if depth == 64 else F.shiftrightunsigned(code, 64 - depth)


def trie_join(codes: DataFrame, budget: int = 2) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct values of ``code`` that differ in at
    most ``budget`` (0 to 2) bits, each pair once."""
    if not 0 <= budget <= 2:
        raise ValueError("the budget must be 0, 1 or 2 bits")
    turns = F.explode(F.array(*[F.struct(F.lit(t).alias("turn"), _turned(F.col("code"), t * RUN).alias("path")) for t in range(3)]))
    paths = codes.select("code").distinct().select(turns.alias("t")).select("t.turn", "t.path")
    shared = paths.groupBy("turn", _node(F.col("path"), RUN).alias("root")).count().filter("count > 1").drop("count")
    # Only paths that share their first run with another one can be in a pair.
    paths = stored(
        paths.withColumn("root", _node(F.col("path"), RUN)).join(shared, ["turn", "root"]).drop("root"), "simhash-paths"
    )
    pairs = shared.select("turn", F.col("root").alias("a"), F.col("root").alias("b"))
    for depth, deeper in zip(DEPTHS, DEPTHS[1:]):
        children = paths.groupBy(
            "turn", _node(F.col("path"), depth).alias("node"), _node(F.col("path"), deeper).alias("child")
        ).agg((F.count("*") > 1).alias("several"))
        left = children.select("turn", F.col("node").alias("a"), F.col("child").alias("a_child"), "several")
        right = children.select("turn", F.col("node").alias("b"), F.col("child").alias("b_child"))
        differing = F.bit_count(F.col("a_child").bitwiseXOR(F.col("b_child")))
        # A node goes on alone only while it holds several paths.
        apart = (F.col("a") < F.col("b")) | (F.col("a_child") < F.col("b_child"))
        pairs = (
            pairs.join(left, ["turn", "a"])
            .join(right, ["turn", "b"])
            .filter((differing <= budget) & (apart | ((F.col("a_child") == F.col("b_child")) & F.col("several"))))
            .select("turn", F.col("a_child").alias("a"), F.col("b_child").alias("b"))
        )
    back = {t: [_turned(F.col(c), (64 - t * RUN) % 64) for c in ("a", "b")] for t in range(3)}
    a, b = (F.when(F.col("turn") == 0, back[0][i]).when(F.col("turn") == 1, back[1][i]).otherwise(back[2][i]) for i in (0, 1))
    return pairs.select(a.alias("x"), b.alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``code`` and ``root``, the smallest code that links ``a``-``b`` reach.

    Alternately hangs every node's larger neighbours, then its smaller ones,
    on its smallest neighbour, until the links form stars. Each step keeps at
    most one link per link, and the rows of a busy node are pre-aggregated."""

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        keep = F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")
        moved = both.filter(keep).join(smallest, "a")
        hung = moved.select(F.col("least").alias("a"), "b")
        if not larger:
            hung = hung.unionByName(smallest.select(F.col("least").alias("a"), F.col("a").alias("b")))
        return hung.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links, "simhash-links")
    seen = digest(edges)
    while True:
        edges = stored(hang(hang(edges, larger=True), larger=False), "simhash-stars")
        now = digest(edges)
        if now == seen:
            return edges.select(F.col("b").alias("code"), F.col("a").alias("root"))
        seen = now


def _grouped(classes: DataFrame, budget: int) -> tuple[DataFrame, DataFrame]:
    """Group the distinct codes of ``classes`` (code, first): ``code`` and
    ``root`` of each, and the smallest ``first`` of each ``root``."""
    roots = components(trie_join(classes, budget))
    classes = stored(
        classes.join(roots, "code", "left").select("code", F.coalesce("root", "code").alias("root"), "first"), "simhash-classes"
    )
    return classes.select("code", "root"), classes.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(documents: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id that chains of links reach. NULL and
    blank texts share fingerprint zero; rows without an id belong to a
    component but never name it. Copies meet through their fingerprint, so
    large groups of copies cost no pairs."""
    coded = stored(fingerprints(documents, shingle), "simhash-codes")
    codes, firsts = _grouped(coded.groupBy("code").agg(F.min("doc_id").alias("first")), budget)
    names = codes.join(firsts, "root").select("code", F.col("first").alias("component_id"))
    return coded.join(names, "code").select("doc_id", "code", "component_id")


def keep_one(documents: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """One row of ``documents`` per group of near duplicates: the one with the
    smallest id, or any if none has an id.

    Rows are told apart by their place in the table, so different texts that
    share an id all stay, and copies without an id don't."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    coded = stored(fingerprints(rows, shingle, keep=("document", "doc_id", "row")), "simhash-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    _, firsts = _grouped(coded.groupBy("code").agg(first), budget)
    return coded.join(firsts.select("first.row"), "row", "left_semi").select("document.*")
