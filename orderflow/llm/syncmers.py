"""Document fingerprints from closed syncmers.

A run of 39 characters is an anchor if the smallest of its 32 inner runs of 8
characters (by hash) is the first or the last one. This depends on nothing
outside the run, so an edit disturbs only the anchors that it touches. A
fingerprint holds all anchors of the whole text and where they stand, so it
grows with the text, to about two fifths of its length; two texts are alike as
far as they share stretches of anchors at equal distances.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

INNER = 8
SPAN = 32
RUN = INNER + SPAN - 1
# Characters of fingerprints that are handed on together.
BATCH_CHARACTERS = 1 << 23
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Two anchors that follow each other are at most SPAN places apart.
ENTRY = np.dtype([("hash", ">u4"), ("step", "u1")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def _runs_of_eight(codes: np.ndarray) -> np.ndarray:
    """A polynomial hash of every run of eight characters."""
    hashes, factor = codes.astype(np.uint64) + np.uint64(1), int(_ODD)
    for step in (1, 2, 4):
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor = factor * factor % (1 << 64)
    return hashes


def anchors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the closed syncmers of a text's code points. A
    text shorter than an anchor is one anchor itself; an empty one has none."""
    if len(codes) < RUN:
        whole = np.uint64(len(codes))
        for code in _mix(codes.astype(np.uint64) + np.uint64(1)):
            whole = _mix(np.array([whole ^ code]))[0]
        return np.array([whole] * bool(len(codes)), np.uint64), np.zeros(min(len(codes), 1), np.int64)
    runs = _runs_of_eight(codes)
    order = _mix(runs)
    least = order
    for step in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-step], least[step:])
    last = len(least)
    places = np.flatnonzero((order[:last] == least) | (order[SPAN - 1 :] == least))
    hashes = np.zeros(len(places), np.uint64)
    for inner in (*range(0, SPAN, INNER), SPAN - 1):
        hashes = _mix(hashes * _ODD + runs[places + inner])
    return hashes, places


def fingerprint(text: str) -> str:
    """All anchors of the text in the order of their places, as Base64: four
    bytes of hash and one of the distance from the anchor before, or from the
    text's beginning."""
    hashes, places = anchors(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))
    entries = np.empty(len(hashes), ENTRY)
    entries["hash"], entries["step"] = hashes >> np.uint64(32), np.diff(places, prepend=0)
    return base64.b64encode(entries.tobytes()).decode()


def _links(entries: np.ndarray) -> np.ndarray:
    """A sorted hash for every two anchors that follow each other, and for the
    distance between them."""
    hashes = entries["hash"].astype(np.uint64)
    return np.sort(_mix(hashes[:-1] * _ODD + (hashes[1:] << np.uint64(8)) + entries["step"][1:]))


def likeness(one: str, other: str) -> float:
    """The share of anchors that two texts have in common (0 to 1).

    Anchors count in pairs that follow each other at the same distance in both
    texts. So every shared passage counts, however far it has moved, and as
    often as both texts hold it. A text with a single anchor has no pair; then
    the anchors themselves are compared."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), ENTRY) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    a, b = (np.sort(a["hash"]), np.sort(b["hash"])) if min(len(a), len(b)) == 1 else (_links(a), _links(b))
    # The n-th of equal values in one text meets the n-th in the other.
    meets = np.searchsorted(b, a) + np.arange(len(a)) - np.searchsorted(a, a)
    shared = np.count_nonzero(b[np.minimum(meets, len(b) - 1)][meets < len(b)] == a[meets < len(b)])
    return shared / (len(a) + len(b) - shared)


def compare_texts(rows: DataFrame, others: Sequence[str]) -> DataFrame:
    """Fingerprint the ``text`` of every row and compare it with the texts in
    the columns ``others``, such as revisions of it.

    The text columns give way to ``fingerprint`` and, for each other text, a
    ``<name>_fingerprint`` and the likeness ``near_<name>``; all remaining
    columns are kept as they are. NULL texts are empty; two empty texts are
    alike. Equal rows stay apart."""
    texts = ["text", *others]
    kept = [c for c in rows.columns if c not in texts]
    found = ["fingerprint", *[f"{c}_fingerprint" for c in others], *[f"near_{c}" for c in others]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, str] = {}
        for batch in batches:
            begin, held, results = 0, 0, []
            for n in range(batch.num_rows):
                given = [batch[c][n].as_py() or "" for c in texts]
                # Neighbouring rows often share a text.
                last = {text: last.get(text) or fingerprint(text) for text in given}
                prints = [last[text] for text in given]
                results.append((*prints, *[likeness(prints[0], other) for other in prints[1:]]))
                held += sum(map(len, prints))
                if held >= BATCH_CHARACTERS or n == batch.num_rows - 1:
                    part = batch.slice(begin, n + 1 - begin)
                    yield pa.record_batch([*[part[c] for c in kept], *map(pa.array, zip(*results))], [*kept, *found])
                    begin, held, results = n + 1, 0, []

    schema = StructType([rows.schema[c] for c in kept])
    for name in found:
        schema = schema.add(name, "double" if name.startswith("near_") else "string")
    return rows.mapInArrow(compare, schema)
