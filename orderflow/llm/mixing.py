"""Mix the sources of a corpus to target weights.

Every source's documents form a stream in a fixed shuffled order, cut into
blocks of equal word counts. A low-discrepancy schedule decides which source
fills each slot of the mix: the van der Corput points are mapped through the
cumulative weights, so every stretch of the mix holds the sources in nearly
their target shares. A source's slots are ranked, and the k-th slot takes the
k-th block of the stream, starting over when the stream ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import stored, with_start, words

# Slots whose ranks are counted together, and shares of the unit interval in
# which a schedule point looks for its source.
SLOTS_PER_BUCKET = 1 << 14
CELLS = 1 << 10
POINT_BITS = 48


@dataclass(frozen=True)
class Mix:
    """``documents``: one row per input row, with its size in words and its
    place in its source's stream. ``sources``: one row per source, with size,
    target and number of slots. ``pieces``: the mix itself, one row per slot
    and document in it: words ``first_word`` to ``first_word + taken - 1`` of
    the document, in the given ``pass`` over the source."""

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3, block_words: int = 1024
) -> Mix:
    """Mix ``documents`` (doc_id, text, source) to weighted source targets.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    as many words as the corpus has. No source gives more than
    ``most_repeats`` times its own words; what it cannot give is shared among
    the others by weight. NULL and blank texts have no words and are never
    taken. Equal rows count each on its own; an empty table gives an empty
    mix. Other columns are ignored."""
    sized = stored(
        documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes"
    )
    sources = stored(_with_targets(sized, weights, most_repeats, block_words), "mix-sources")
    placed = (
        sized.join(sources.select("source_no", F.col("source").alias("known")), F.col("source").eqNullSafe(F.col("known")))
        .drop("known")
        .withColumn("order_key", F.xxhash64("doc_id", F.lit("mix")))
        .withColumn("bucket", F.shiftrightunsigned("order_key", 52))
    )
    streamed = stored(
        with_start(placed, "size", ["source_no"], "bucket", ["order_key", "doc_id", "size"]).drop("order_key", "bucket"),
        "mix-streams",
    )
    pieces = _join_blocks(streamed, _schedule(sources), sources, block_words)
    return Mix(streamed, sources, pieces)


def _with_targets(sized: DataFrame, weights: Sequence[int], most_repeats: int, block_words: int) -> DataFrame:
    """One row per source. Targets are ``level * weight`` or the source's
    limit, whichever is less. Taking sources by the weight at which they meet
    their limit, the level that the remaining ones share first rises and then
    falls; its peak is the level at which no source is above its limit."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left_words = F.sum("source_size").over(everything) - most_repeats * F.coalesce(
        F.sum("source_size").over(earlier), F.lit(0)
    )
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    targets = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("level", left_words / left_weight)
        .withColumn("level", F.max("level").over(everything))
        .withColumn(
            "target",
            F.least((most_repeats * F.col("source_size")).cast("double"), F.col("level") * F.col("weight")),
        )
    )
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("whole_target") / F.col("source_size"))).otherwise(0)
    slots = F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        targets.withColumn("whole_target", F.round("target").cast("long"))
        .withColumn("blocks", blocks)
        .withColumn("passes", passes)
        .withColumn("rest", F.col("whole_target") - F.col("passes") * F.col("source_size"))
        .withColumn("slots", slots)
        .withColumn("slots_before", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .drop("level")
    )


def _schedule(sources: DataFrame) -> DataFrame:
    """One row per slot: slot, source_no and the slot's rank in its source.

    The points give each source its number of slots up to a few; slots beyond
    the target stay empty, and missing ones close the schedule."""
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("slot"), POINT_BITS, "0")), 2, 10).cast("double")
    points = spark.range(total).select(F.col("id").alias("slot")).withColumn("point", reversed_bits / float(1 << POINT_BITS))
    low, high = F.col("slots_before") / F.lit(max(total, 1)), (F.col("slots_before") + F.col("slots")) / F.lit(max(total, 1))
    shares = (
        sources.filter("slots > 0")
        .select("source_no", low.alias("low"), high.alias("high"))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    )
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares, "cell")
        .filter("low <= point and point < high")
        .select("source_no", "slot", F.lit(1).alias("one"), F.floor(F.col("slot") / SLOTS_PER_BUCKET).alias("bucket"))
    )
    drawn = stored(drawn, "mix-slots")
    ranked = with_start(drawn, "one", ["source_no"], "bucket", ["slot"]).select("source_no", "slot", F.col("start").alias("rank"))
    missing = (
        sources.select("source_no", "slots")
        .join(drawn.groupBy("source_no").agg(F.count("*").alias("drawn")), "source_no", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .filter("drawn < slots")
        .select("source_no", F.explode(F.sequence(F.col("drawn"), F.col("slots") - 1)).alias("rank"))
        .select("source_no", (F.col("rank") + total).alias("slot"), "rank")
    )
    return ranked.unionByName(missing)


def _join_blocks(streamed: DataFrame, slots: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Give the k-th slot of each source the k-th block of its stream."""
    last_word = F.col("start") + F.col("size") - 1
    parts = (
        streamed.filter("size > 0")
        .withColumn(
            "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last_word / block_words)))
        )
        .withColumn("from", F.greatest("start", F.col("block") * block_words))
        .withColumn("to", F.least(last_word + 1, (F.col("block") + 1) * block_words))
        .select("source_no", "block", "doc_id", "start", "from", "to")
    )
    taken = F.least("to", F.when(F.col("pass") < F.col("passes"), F.col("to")).otherwise(F.col("rest"))) - F.col("from")
    return (
        slots.join(sources.select("source_no", "slots", "blocks", "passes", "rest"), "source_no")
        .filter("rank < slots")
        .withColumn("pass", F.floor(F.col("rank") / F.col("blocks")))
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .join(parts, ["source_no", "block"])
        .withColumn("taken", taken)
        .filter("taken > 0")
        .select("slot", "source_no", "pass", "doc_id", "start", (F.col("from") - F.col("start")).alias("first_word"), "taken")
    )


def document_shares(mix: Mix) -> DataFrame:
    """Per document: its size, its source's size and target, and the words
    the mix takes from it, repeats counted."""
    taken = mix.pieces.groupBy("source_no", "start").agg(F.sum("taken").alias("taken")).withColumn("size_known", F.lit(True))
    return (
        mix.documents.withColumn("size_known", F.when(F.col("size") > 0, True))
        .join(taken, ["source_no", "start", "size_known"], "left")
        .join(mix.sources.select("source_no", "source_size", "target"), "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """``documents`` as the mix takes them: one row per pass that takes words
    of a document, with its whole text, or the words taken where a source's
    target ends inside it. Rows that are never taken are left out.

    Rows are matched by id, source and size; rows equal in these are told
    apart by the order of their text hashes, as any of them may be taken."""
    copies = Window.partitionBy("doc_id", "source", "size")
    per_pass = (
        mix.pieces.groupBy("source_no", "start", "pass")
        .agg(F.sum("taken").alias("taken"))
        .groupBy("source_no", "start")
        .agg(F.collect_list("taken").alias("takes"))
    )
    takes = (
        mix.documents.filter("size > 0")
        .withColumn("copy", F.row_number().over(copies.orderBy("start")))
        .join(per_pass, ["source_no", "start"])
        .select(
            F.xxhash64("doc_id", "source", "size").alias("row_key"),
            F.struct("doc_id", "source", "size", "copy").alias("row_id"),
            "takes",
        )
    )
    rows = (
        documents.select(
            F.struct("*").alias("document"), "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")
        )
        .withColumn("copy", F.row_number().over(copies.orderBy(F.xxhash64("document.text"))))
        .select(
            "document",
            F.xxhash64("doc_id", "source", "size").alias("row_key"),
            F.struct("doc_id", "source", "size", "copy").alias("own_id"),
        )
    )
    leading_words = F.array_join(
        F.slice(F.regexp_extract_all("document.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), 1, F.col("take").cast("int")), ""
    )
    text = F.when(F.col("take") < F.col("own_id.size"), leading_words).otherwise(F.col("document.text"))
    return (
        rows.join(takes, "row_key")
        .filter(F.col("own_id").eqNullSafe(F.col("row_id")))
        .withColumn("take", F.explode("takes"))
        .select([text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns])
    )
