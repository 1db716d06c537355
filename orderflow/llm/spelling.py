"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A rare word with a far more frequent near word is taken for a
variant of it.

Near words are found by scanning sorted lists. The scan fills a narrow band of
the edit matrix row by row. Rows for letters that a word shares with the one
before it are kept, and once the letters so far are more than one edit away,
all words that begin with them are skipped.

One edit leaves two thirds of both words as they are. Words are therefore
listed under each third left out in turn, so that no list holds more than the
words that agree in the other two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import stored

THIRDS = 3


def shared_letters(a: str, b: str) -> int:
    """How many letters two words have in common from their beginning."""
    for place, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return place
    return min(len(a), len(b))


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places ``i < j`` of all near words in a sorted list without repeats.

    ``rows[d]`` holds the edits between the first d letters of the scanned
    word and the first d - 1, d and d + 1 letters of word i."""
    shared = [0, *map(shared_letters, words, words[1:])]
    for i, own in enumerate(words):
        rows = [(2, 0, 1), *[(1, 0, 1)] * len(own)]
        kept, j = len(own), i + 1
        while j < len(words):
            word, kept = words[j], min(kept, shared[j])
            del rows[kept + 1 :]
            for d in range(kept, len(word)):
                less, equal, more = rows[d]
                # The letters of word i that the next letter is held against.
                before, here, after = own[d - 1 : d] if d else "", own[d : d + 1], own[d + 1 : d + 2]
                low = min(less + (before != word[d]), equal + 1)
                middle = min(equal + (here != word[d]), low + 1, more + 1)
                high = min(more + (after != word[d]), middle + 1)
                rows.append((low, middle, high))
                if low > 1 and middle > 1 and high > 1:
                    break
            kept = len(rows) - 1
            cell = len(own) - len(word) + 1
            if kept == len(word) and 0 <= cell <= 2 and rows[-1][cell] == 1:
                yield i, j
            j += 1
            if min(rows[-1]) > 1:
                while j < len(words) and shared[j] >= kept:
                    j += 1


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n; no word twice) with a near word: ``word``,
    their number ``n_near``, and the most frequent one with its count as
    ``near`` and ``near_n`` (of equal ones the first in code-point order)."""
    # A word meets words of its own length and of one more or less. The longer
    # of a pair has ``length`` letters and the edit lies at ``low`` to ``high``.
    size = F.length("word")
    places = F.explode(
        F.expr(f"flatten(transform(array(length(word), length(word) + 1), t -> transform(sequence(0, {THIRDS - 1}), k -> struct(t as length, cast(k * t div {THIRDS} as int) as low, cast((k + 1) * t div {THIRDS} - 1 as int) as high))))")
    ).alias("at")
    end = F.col("at.length") - 1 - F.col("at.high")
    listed = words.select("word", "n", places).filter("at.low <= at.high").select(
        "word", "n", "at",
        F.substring("word", F.col("at.low") + 1, size - F.col("at.low") - end).alias("middle"),
        F.concat_ws(" ", "at.length", "at.low", F.concat(F.substring("word", F.lit(1), F.col("at.low")), F.substring("word", size - end + 1, end))).alias("list"),
    ).select("list", "middle", "word", "n", "at.*")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["list"], batch["middle"], batch["word"], batch["n"], batch["length"], batch["low"], batch["high"]))
        found = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            group = list(group)
            if len(group) < 2:
                continue
            near: dict[str, list] = {}
            for i, j in near_pairs([row[1] for row in group]):
                (_, _, a, a_n, length, low, high), (_, _, b, b_n, *_) = group[i], group[j]
                # Some pairs are in several lists: one of them counts.
                if max(len(a), len(b)) == length and low <= shared_letters(a, b) <= high:
                    near.setdefault(a, []).append((-b_n, b))
                    near.setdefault(b, []).append((-a_n, a))
            found += [(word, len(others), *min(others)) for word, others in near.items()]
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["word", "n_near", "order", "near"])
                found = []
        yield pd.DataFrame(found, columns=["word", "n_near", "order", "near"])

    sorted_lists = listed.repartition("list").sortWithinPartitions("list", "middle")
    parts = sorted_lists.mapInPandas(scan, "word string, n_near long, order long, near string")
    best = F.min(F.struct("order", "near")).alias("best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def last_forms(links: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``: where following ``word`` -> ``form`` ends. Every
    join doubles the way covered; ``steps`` links are the most in a row."""
    links = stored(links.select("word", F.col("form").alias("root")), "spelling-links")
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-links")
    return links


def group_variants(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every distinct ``word`` of ``occurrences`` (one row each time it occurs)
    with ``least_letters`` and ``least_count`` or more, and its variants.

    ``form`` is the near word with the largest count ``form_n`` if that is
    ``ratio`` times the word's own count ``n`` or more, else NULL. ``root`` is
    the form's form and so on, the word itself if it has no form. ``n_near``
    counts all near words. NULL words are ignored."""
    words = occurrences.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(words.filter(F.col("n") >= least_count), "spelling-words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    formed = stored(formed, "spelling-forms")
    # Counts grow by the ratio with every link.
    most = formed.agg(F.max("form_n")).first()[0] or 1
    roots = last_forms(formed.filter("form is not null"), math.ceil(math.log(most, ratio)) + 1)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
