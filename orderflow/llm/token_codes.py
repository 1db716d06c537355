"""Token ids of a corpus in files that give any token without decoding others.

The format is that of directly addressable codes. An id is split into chunks
of eight bits. Level 0 has the lowest chunk of every id, and a bit that says
whether the id goes on; level 1 has the next chunk of those that do, and so
on. A directory counts the set bits before every 512th one, so the place of
an id's next chunk is found by counting a few bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.tokens import worker_encoder

RANK_EVERY = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as levels: count, chunks, bitmap and directory."""
    out = [struct.pack("<I", len(ids))]
    while len(ids):
        longer = ids > 255
        bitmap = np.packbits(longer, bitorder="little")
        counts = np.add.reduceat(longer, np.arange(0, len(ids), RANK_EVERY), dtype=np.int64)
        directory = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
        out += [(ids & 255).astype(np.uint8).tobytes(), bitmap.tobytes(), directory.tobytes()]
        ids = ids[longer] >> 8
        out.append(struct.pack("<I", len(ids)))
    return b"".join(out)


class TokenCodes:
    """Reads what :func:`encode_ids` wrote."""

    def __init__(self, codes: bytes):
        self.levels = []
        at = 0
        while count := struct.unpack_from("<I", codes, at)[0]:
            bitmap_at = at + 4 + count
            directory_at = bitmap_at + -(-count // 8)
            blocks = -(-count // RANK_EVERY)
            self.levels.append(
                (
                    np.frombuffer(codes, np.uint8, count, at + 4),
                    np.frombuffer(codes, np.uint8, directory_at - bitmap_at, bitmap_at),
                    np.frombuffer(codes, "<u4", blocks, directory_at),
                )
            )
            at = directory_at + 4 * blocks
        self.count = len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, from one chunk per level."""
        if not 0 <= place < self.count:
            raise IndexError(place)
        value = 0
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * level)
            if not bitmap[place >> 3] >> (place & 7) & 1:
                break
            block = place // RANK_EVERY
            before = np.unpackbits(bitmap[block * RANK_EVERY // 8 : (place >> 3) + 1], bitorder="little")
            place = int(directory[block]) + int(before[: place - block * RANK_EVERY].sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, as little-endian unsigned 32-bit integers."""
        ids = np.zeros(0, "<u4")
        for chunks, bitmap, _ in reversed(self.levels):
            longer = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            lower = chunks.astype("<u4")
            lower[longer] |= ids << 8
            ids = lower
        return ids


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, segment_tokens: int = 1 << 20) -> None:
    """Encode whole texts (doc_id, text) and write them in ascending id order.

    Each row of the files is a segment: the ids of some whole documents, about
    ``segment_tokens`` of them, with the documents' ids and lengths and the
    number of ids before it in its part, which is what one task wrote. NULL
    texts are empty and have just ``end_id``. Rows without an id come first,
    and rows of one id in the order of their texts."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, part_start = worker_encoder(tokenizer, keeps_spaces=False), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, texts, size = [], [], 0

        def segment() -> pd.DataFrame:
            codes = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
            row = (part, part_start, size, doc_ids, [len(t) // 4 for t in texts], codes)
            return pd.DataFrame([row], columns=["part", "part_start", "tokens", "doc_ids", "lengths", "codes"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                doc_ids.append(doc_id)
                texts.append((encoder.encode(text) if text else b"") + end)
                size += len(texts[-1]) // 4
                if size >= segment_tokens:
                    yield segment()
                    doc_ids, texts, size, part_start = [], [], 0, part_start + size
        if texts:
            yield segment()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    # Ids are text on their way through pandas, which would round large ones.
    (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(segments, "part int, part_start long, tokens long, doc_ids array<string>, lengths array<long>, codes binary")
        .withColumn("doc_ids", F.col("doc_ids").cast(f"array<{id_type}>"))
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments, with ``start``: the number of ids in all earlier ones."""
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before_part"))
    # One row per writing task: small enough to send to all tasks, so that the
    # codes stay where they are read.
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before_part") + F.col("part_start")).drop("before_part")


def document_digests(segments: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the CRC-32 of
    its ids as little-endian unsigned 32-bit integers."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, lengths, codes in batch.itertuples(index=False):
                stops = np.cumsum(lengths)
                ids = TokenCodes(codes).all().tobytes()
                sums = [zlib.crc32(ids[4 * (stop - n) : 4 * stop]) for n, stop in zip(lengths, stops)]
                yield pd.DataFrame({"doc_id": doc_ids, "start": start + stops - lengths, "n_tokens": lengths, "ids_crc32": sums})

    rows = segments.select("start", F.col("doc_ids").cast("array<string>").alias("doc_ids"), "lengths", "codes")
    described = rows.mapInPandas(digests, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return described.withColumn("doc_id", F.col("doc_id").cast(segments.schema["doc_ids"].dataType.elementType))
