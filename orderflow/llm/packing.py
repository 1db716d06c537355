"""Pack tokenized documents into training sequences of a fixed length.

Best fit in bulk-synchronous rounds. In each round the open documents and the
gaps of the sequences stand in one order of falling length. A sweep over this
order pairs every document with the smallest free gap that holds it, all
pairs at once; the gaps shrink, and the next round places what is left. Rows
of equal length are told apart by rank, so no gap is given twice.

Short documents come last, to fill what the others leave. Those of one length
travel in bundles, which count as one document; when no gap holds a bundle any
more, it is halved. So a sequence is full after a few rounds, however many
documents it takes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import stored, with_start
from orderflow.llm.tokens import worker_encoder
from orderflow.session import new_work_dir

# Documents whose token ids a task holds at once.
DOCUMENTS_AT_ONCE = 500
# Groups in which rows of equal length are ranked.
RANK_BUCKETS = 1 << 9


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of a document (doc_id, text): doc_id, piece, start,
    length and its token ids, four bytes each, the lowest first.

    A document is the ids of its whole text and ``end_id``; NULL counts as
    empty. Only documents above ``capacity`` are cut, from the end, so just
    the first piece may be shorter than ``capacity``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer, keeps_spaces=True)
        end = np.array([end_id], "<u4").tobytes()
        parts = (batch[at : at + DOCUMENTS_AT_ONCE] for batch in batches for at in range(0, len(batch), DOCUMENTS_AT_ONCE))
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"].array, part["text"].array):
                ids = encoder.encode(text) + end if text else end
                total = len(ids) // 4
                first = total % capacity or capacity
                cuts = [0, *range(first, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # As numbers, pandas would round large ids beside a NULL.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    cut_texts = texts.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
    return cut_texts.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def as_open_rows(ranked: DataFrame, bundle: int) -> DataFrame:
    """Rows (length, rank) as open rows for :func:`match_round`: one for every
    bundle of equal lengths, which has ``bundle`` tokens at most or is a single
    document."""
    fit = F.greatest(F.lit(1), F.floor(F.lit(bundle) / F.col("length")))
    bundles = ranked.groupBy("length", F.floor(F.col("rank") / fit)).agg(F.min("rank").alias("number"), F.count("*").alias("count"))
    return bundles.select(
        F.lit(False).alias("is_gap"), (F.col("length") * F.col("count")).alias("size"), F.struct("number", "length", "count").alias("id")
    )


def new_gaps(spark: SparkSession, opened: int, tokens: int, capacity: int) -> DataFrame:
    """Open rows for enough empty sequences to hold ``tokens``."""
    none = F.lit(0).cast("long")
    return spark.range(opened, opened - (-tokens // capacity)).select(
        F.lit(True).alias("is_gap"),
        F.lit(capacity).cast("long").alias("size"),
        F.struct(F.col("id").alias("number"), none.alias("length"), none.alias("count")).alias("id"),
    )


def halved(rows: DataFrame) -> DataFrame:
    """Open rows with every bundle cut in two."""
    number, length, count = (F.col("id").getField(c) for c in ("number", "length", "count"))
    first = F.ceil(count / 2)

    def part(start: Column, n: Column) -> Column:
        return F.struct(start.alias("number"), length.alias("length"), n.alias("count"))

    parts = F.when(~F.col("is_gap") & (count > 1), F.array(part(number, first), part(number + first, count - first))).otherwise(F.array("id"))
    split = rows.select("is_gap", "size", F.explode(parts).alias("id"))
    return split.withColumn("size", F.when(F.col("is_gap"), F.col("size")).otherwise(length * count))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``, filling few sequences without gaps between their rows.

    Other columns, such as the token ids, come along; the search for places
    doesn't read them. Every row counts on its own, equal ones too; an empty
    table stays empty. Full rows have a sequence to themselves, numbered below zero."""
    # Half the bytes of token ids are zeros, which zstd takes out best.
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pack-pieces", compression="zstd")
    full = pieces.filter(F.col("length") >= capacity).select(
        "piece_id", (-1 - F.col("piece_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.filter(F.col("length") < capacity).select("piece_id", F.col("length").cast("long").alias("length"))
    ranked = stored(with_rank(short, ["length"], "piece_id").withColumnRenamed("start", "rank"), "pack-ranks")
    is_short = F.col("length") <= capacity // 16
    long_count, short_count, tokens = ranked.agg(F.count_if(~is_short), F.count_if(is_short), F.coalesce(F.sum("length"), F.lit(0))).first()
    spark, rounds = pieces.sparkSession, new_work_dir(pieces.sparkSession, "pack-rounds")
    open_rows, opened, count = new_gaps(spark, 0, tokens, capacity), -(-tokens // capacity), 0
    is_placed = "not is_gap and other_id is not null"
    for rows, waiting in ((ranked.filter(~is_short), long_count), (ranked.filter(is_short), short_count)):
        open_rows, matched, bundles = open_rows.unionByName(as_open_rows(rows, capacity // 8)), True, 0
        while waiting:
            if not matched and bundles:
                open_rows = halved(open_rows)
            elif not matched:
                open_rows, opened = open_rows.unionByName(new_gaps(spark, opened, tokens, capacity)), opened - (-tokens // capacity)
            path, count = f"{rounds}/round={count}", count + 1
            found = match_round(open_rows)
            found.write.parquet(path)
            round_rows = spark.read.schema(found.schema).parquet(path)
            waits = F.expr("not is_gap and other_id is null")
            matched, waiting, bundles, tokens = round_rows.agg(
                F.count_if(F.expr(is_placed)), F.count_if(waits), F.count_if(waits & (F.col("id.count") > 1)), F.sum(F.when(waits, F.col("size")))
            ).first()
            left = F.when(F.col("is_gap"), F.col("size") - F.coalesce("other_size", F.lit(0))).otherwise(F.col("size"))
            open_rows = round_rows.filter("is_gap or other_id is null").select("is_gap", left.alias("size"), "id").filter("size > 0")
    placed = full
    if count:
        # One scan over all rounds, however many there were.
        pairs = spark.read.schema(found.schema).parquet(rounds).filter(is_placed)
        members = pairs.select("id", "other_id", "other_size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("id.count") - 1)).alias("member"))
        places = members.select(
            F.col("id.length").alias("length"),
            (F.col("id.number") + F.col("member")).alias("rank"),
            F.col("other_id.number").alias("sequence_id"),
            (capacity - F.col("other_size") + F.col("member") * F.col("id.length")).alias("offset"),
        )
        placed = full.unionByName(ranked.join(places, ["length", "rank"]).select("piece_id", "sequence_id", "offset"))
    return pieces.join(placed, "piece_id").drop("piece_id")


def with_rank(rows: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Add ``start``, the number of rows before each one in its group, by a
    hash of ``order``. A large group is ranked in parts."""
    counted = rows.withColumn("one", F.lit(1)).withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(RANK_BUCKETS)))
    return with_start(counted, "one", group, "bucket", [order]).drop("one", "bucket")


def match_round(rows: DataFrame) -> DataFrame:
    """Pair documents with gaps: rows (is_gap, size, id) gain ``other_id`` and
    ``other_size``, NULL where a row stays alone.

    Going down the sizes, a gap raises the level by one and a document lowers
    it. The gap that a document takes is the last one that rose to the level
    it leaves, which is the smallest one still free. Levels are computed from
    the counts per size (a bounded table) and the rank within a size; a level
    is crossed at most twice per size, so its rows stay few."""
    ranked = with_rank(rows, ["is_gap", "size"], "id")
    larger = Window.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        rows.groupBy("size")
        .agg(F.count_if("is_gap").alias("gaps"), F.count_if(~F.col("is_gap")).alias("documents"))
        .select("size", "gaps", F.coalesce(F.sum(F.col("gaps") - F.col("documents")).over(larger), F.lit(0)).alias("level_above"))
    )
    level = F.col("level_above") + F.when(F.col("is_gap"), F.col("start") + 1).otherwise(F.col("gaps") - F.col("start"))
    at_level = Window.partitionBy("level").orderBy(F.desc("size"), F.desc("is_gap"))
    other = F.struct("is_gap", "size", "id")
    neighbour = F.when(F.col("is_gap"), F.lead(other).over(at_level)).otherwise(F.lag(other).over(at_level))
    return (
        ranked.join(sizes, "size")
        .withColumn("level", level)
        .withColumn("other", neighbour)
        .withColumn("other", F.when(F.col("other.is_gap") != F.col("is_gap"), F.col("other")))
        .select("is_gap", "size", "id", F.col("other.id").alias("other_id"), F.col("other.size").alias("other_size"))
    )
