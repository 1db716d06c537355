"""Compress vectors to short codes with one small codebook per part.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its codebook. Codebooks are learned with Lloyd's method:
assign all parts, move each entry to the mean of its parts, repeat.

Between two rounds most entries stay where they are. A part whose entry stayed
knows its exact distance to it, so it is only compared with the entries that
moved; the other parts are compared with all. Both give the same result as a
full comparison, also for ties, which go to the lower number.

All arithmetic is in whole numbers, so results don't depend on how Spark deals
the rows. Tasks return one sum per entry; only codebooks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from orderflow.llm.shared import stored

# Components this large or larger would not fit exact sums of squares.
LARGEST = 1 << 24


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down. NULL if the vector or a
    component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(vector, lambda x: F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * scale)))
    return F.when(finite, F.transform(bounded, lambda x: F.floor(x).cast("int")))


def distances(cells: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every entry."""
    out = np.zeros((len(cells), len(entries)), np.int64)
    for column, values in zip(cells.T, entries.T):
        out += (column[:, None] - values[None, :]) ** 2
    return out


def reassign(cells: np.ndarray, entries: np.ndarray, moved: np.ndarray, nearest: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``nearest`` and ``distance`` of one part up to date in place."""
    stayed = ~moved[nearest]
    rows = np.flatnonzero(~stayed)
    if len(rows):
        to_all = distances(cells[rows], entries)
        nearest[rows], distance[rows] = to_all.argmin(axis=1), to_all.min(axis=1)
    rows, active = np.flatnonzero(stayed), np.flatnonzero(moved)
    if len(rows) and len(active):
        to_active = distances(cells[rows], entries[active])
        best, least = active[to_active.argmin(axis=1)], to_active.min(axis=1)
        better = (least < distance[rows]) | ((least == distance[rows]) & (best < nearest[rows]))
        nearest[rows[better]], distance[rows[better]] = best[better], least[better]


def _parts(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells (rows, parts, width), nearest entries and distances of a batch."""
    rows = batch.num_rows
    cells = batch["cells"].flatten().to_numpy().astype(np.int64).reshape(rows, parts, -1)
    code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).astype(np.int64).reshape(rows, parts)
    return cells, code, batch["distances"].flatten().to_numpy().copy().reshape(rows, parts)


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, code, distance = _parts(batch, len(codebooks))
            for p, entries in enumerate(codebooks):
                reassign(cells[:, p], entries, moved[p], code[:, p], distance[:, p])
            ends = np.arange(0, distance.size + 1, len(codebooks), dtype=np.int32)
            new = {
                "code": pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary()),
                "distances": pa.ListArray.from_arrays(pa.array(ends), pa.array(distance.ravel())),
            }
            yield pa.record_batch([new.get(name, batch[name]) for name in batch.schema.names], batch.schema.names)

    return stored(state.mapInArrow(assign, state.schema), "vector-codes")


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down."""
    parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                cells, code, _ = _parts(batch, parts)
                np.add.at(sums[:, :width], (code + np.arange(parts) * size).ravel(), cells.reshape(-1, width))
                sums[:, width] += np.bincount((code + np.arange(parts) * size).ravel(), minlength=parts * size)
        entry, place = np.nonzero(sums)
        yield pa.record_batch([pa.array(entry), pa.array(place), pa.array(sums[entry, place])], ["entry", "place", "total"])

    totals = state.select("cells", "code", "distances").mapInArrow(add, "entry long, place long, total long")
    sums = np.zeros((parts * size, width + 1), np.int64)
    for entry, place, total in totals.groupBy("entry", "place").agg(F.sum("total")).collect():
        sums[entry, place] = total
    used = sums[:, width] > 0
    moved = codebooks.reshape(-1, width).copy()
    moved[used] = sums[used, :width] // sums[used, width:]
    return moved.reshape(codebooks.shape)


@dataclass(frozen=True)
class Compressed:
    """``codes`` has the kept columns, ``code`` (one byte per part) and
    ``error`` (the squared distance to what the code stands for).
    ``codebooks`` holds the entries by part, entry and component."""

    codes: DataFrame
    codebooks: np.ndarray


def compress(
    vectors: DataFrame, keep: Sequence[str], parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> Compressed:
    """Learn codebooks on all vectors, starting from those with the smallest
    ids, and encode every vector. There can be up to 256 entries.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left
    out. The smallest id sets the number of components; vectors with another
    number, or with a component of 2**24 / ``scale`` or more, stay with a NULL
    code and error. Rows may repeat; a NULL id comes last."""
    spark = vectors.sparkSession
    keep = [c for c in keep if c != id_column]
    cells = vectors.select(id_column, *keep, whole_numbers(F.col(vector_column), scale).alias("cells")).filter("cells is not null")
    fits = F.forall("cells", lambda x: F.abs(x) < LARGEST) & (F.size("cells") > 0)
    order = [F.col(id_column).asc_nulls_last(), "cells"]
    first = cells.filter(fits).orderBy(*order).select(F.size("cells")).first()
    length = first[0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    fits = fits & (F.size("cells") == length)
    start = cells.filter(fits).orderBy(*order).limit(entries).select("cells").collect()
    codebooks = np.array([r["cells"] for r in start], np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)

    unassigned = [F.lit(bytes(parts)).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("distances")]
    state = cells.filter(fits).select("*", *unassigned)
    state = spark.createDataFrame([], _nullable(state.schema)) if not start else state
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds if start else 0):
        state = _assigned(state, codebooks, moved)
        new = _means(state, codebooks)
        codebooks, moved = new, (new != codebooks).any(axis=2)
    if start:
        state = _assigned(state, codebooks, moved)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    other = cells.filter(~fits).select(id_column, *keep, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return Compressed(state.select(id_column, *keep, "code", error.alias("error")).unionByName(other), codebooks)


def _nullable(schema: StructType) -> StructType:
    fields = {"code": BinaryType(), "distances": ArrayType(LongType())}
    out = StructType()
    for field in schema:
        out.add(field.name, fields.get(field.name, field.dataType))
    return out


def restore(codes: DataFrame, codebooks: np.ndarray, scale: int = 256) -> DataFrame:
    """Add ``restored``: the vector that each ``code`` stands for."""

    def look_up(code: bytes | None) -> list[float] | None:
        return None if code is None else (codebooks[np.arange(len(codebooks)), list(code)].ravel() / scale).tolist()

    return codes.withColumn("restored", F.udf(look_up, "array<double>", useArrow=True)("code"))


def with_group_sum(rows: DataFrame, value: str, group: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with an equal ``group``
    (NULLs are equal).

    Groups with a thousandth of all rows or more, so a thousand at most, are
    broadcast; no row of a large group is shuffled."""
    rows = stored(rows, "group-sum-rows")
    sums = stored(rows.groupBy(F.col(group).alias("same")).agg(F.sum(value).alias(name), F.count("*").alias("in_group")), "group-sums")
    least = max(1, rows.count() // 1000)
    large, small = sums.filter(F.col("in_group") > least), sums.filter(F.col("in_group") <= least)
    same = F.col(group).eqNullSafe(F.col("same"))
    in_large = rows.join(F.broadcast(large), same)
    in_small = rows.join(F.broadcast(large.select("same")), same, "left_anti").join(small, same)
    return in_large.unionByName(in_small).drop("same", "in_group")
