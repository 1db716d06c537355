"""Deal documents into shards of nearly equal bytes by histogram sort.

Documents are ordered by a key made of a hash of the text and a hash of the
id, so equal texts stand together. The boundaries between shards are found by
counting: each pass sums the exact bytes below candidate keys over the whole
table and refines the candidates next to a wanted boundary, until every
boundary is within tolerance. The rows are exchanged once, afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import stored, with_start

# Hexadecimal digits of each half of the key, and those that a pass refines.
HALF = 15
STEP = 3
FILE_BYTES = 128 << 20


def order_key(text: Column, doc_id: Column) -> Column:
    """30 hexadecimal digits: 15 of the text's hash, then 15 of the id's."""
    digits = [F.substring(F.lpad(F.hex(F.xxhash64(c)), 16, "0"), 1, HALF) for c in (text, doc_id)]
    return F.concat(*digits)


def find_boundaries(keyed: DataFrame, shards: int, tolerance: float = 0.02) -> list[str]:
    """The first key of every shard but the first, for rows (key, size).

    Each boundary leaves its wanted number of bytes below it, give or take
    ``tolerance`` of a shard. A group of equal texts is cut only where no
    boundary beside it is that close. Rows with one and the same key stay
    together. A pass returns at most 4096 sums for each open boundary."""
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    allowed = tolerance * total / shards
    found: dict[int, str] = {}
    # Open boundaries: number -> (prefix of the keys around it, bytes below that prefix).
    around = {n: ("", 0) for n in range(1, shards)}
    for length in range(STEP, 2 * HALF + 1, STEP):
        if not around:
            break
        prefixes = sorted({prefix for prefix, _ in around.values()})
        sums = (
            keyed.filter(F.substring("key", 1, length - STEP).isin(prefixes))
            .groupBy(F.substring("key", 1, length).alias("prefix"))
            .agg(F.sum("size").alias("bytes"))
            .orderBy("prefix")
            .collect()
        )
        refined = {}
        for n, (prefix, below) in around.items():
            wanted = total * n / shards
            for row in (r for r in sums if r["prefix"].startswith(prefix)):
                if below + row["bytes"] < wanted:
                    below += row["bytes"]
                    continue
                before, after = wanted - below, below + row["bytes"] - wanted
                if min(before, after) <= allowed or length == 2 * HALF:
                    # "~" sorts after every digit, so the boundary is the end of this prefix.
                    found[n] = row["prefix"] if before <= after else row["prefix"] + "~"
                else:
                    refined[n] = (row["prefix"], below)
                break
            else:
                found[n] = prefix + "~"
        around = refined
    return [found[n] for n in sorted(found)]


def shard_of(boundaries: list[str]) -> Column:
    """The shard of a row's ``key``."""
    first_keys = F.array(*[F.lit(b) for b in boundaries]).cast("array<string>")
    return F.size(F.filter(first_keys, lambda b: b <= F.col("key")))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, the gapless place of a row (shard, key) in its shard.

    Other columns are kept. Slots follow the leading digits of both halves of
    the key, so that a large group of equal texts is ranked in parts."""
    bucket = F.concat(F.substring("key", 1, STEP), F.substring("key", HALF + 1, 2))
    dealt = sharded.withColumn("bucket", bucket).withColumn("one", F.lit(1).cast("long"))
    return with_start(dealt, "one", ["shard"], "bucket", ["key"]).withColumnRenamed("start", "slot").drop("bucket", "one")


def assign_shards(keyed: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a ``key``."""
    return with_slots(keyed.withColumn("shard", shard_of(boundaries)))


def row_bytes(text: Column) -> Column:
    """What a document counts for: its UTF-8 bytes and eight for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def write_shards(documents: DataFrame, path: str, shards: int, tolerance: float = 0.02, files_per_shard: int | None = None) -> None:
    """Write ``documents`` (doc_id, text and others but ``shard``) as one
    folder per shard.

    Boundaries are found on keys and sizes alone. Then one exchange brings the
    rows of each file to one task, which sorts them. A shard has
    ``files_per_shard`` files, by default one for each 128 MB."""
    key, size = order_key(F.col("text"), F.col("doc_id")).alias("key"), row_bytes(F.col("text")).alias("size")
    slim = stored(documents.select(key, size), "shard-keys")
    first_keys = find_boundaries(slim, shards, tolerance)
    if files_per_shard is None:
        total = slim.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        files_per_shard = max(1, -(-total // (shards * FILE_BYTES)))
    file = F.col("shard") * files_per_shard + F.pmod(F.xxhash64("key"), F.lit(files_per_shard))
    (
        documents.select(F.struct("*").alias("document"), key)
        .withColumn("shard", shard_of(first_keys))
        .repartitionById(shards * files_per_shard, file.cast("int"))
        .sortWithinPartitions("shard", "key")
        .select("document.*", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def largest_deviation(sharded: DataFrame) -> float:
    """How far the fullest or emptiest shard is from the mean, as a share."""
    sizes = sharded.groupBy("shard").agg(F.sum("size").alias("bytes"))
    mean = F.avg("bytes").over(Window.partitionBy())
    return sizes.select((F.abs(F.col("bytes") - mean) / mean).alias("off")).agg(F.max("off")).first()[0]
