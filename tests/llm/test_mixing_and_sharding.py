import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.llm import mixing, queries, sharding
from orderflow.session import new_work_dir
from orderflow.sources.tables import read_table


def test_mix_meets_capped_targets(odd_documents, odd_rows):
    mix = mixing.mix_sources(odd_documents, block_words=100)
    rows = mixing.document_shares(mix).collect()
    assert len(rows) == len(odd_rows)
    sizes = Counter()
    for _, text, _, source in odd_rows:
        sizes[source] += len((text or "").split())
    # a, b, c and NULL weigh 1, 2, 3 and 1; c and NULL stop at three times their size.
    capped = 3 * (sizes["c"] + sizes[None])
    left = sum(sizes.values()) - capped
    targets = {"a": left / 3, "b": left * 2 / 3, "c": 3 * sizes["c"], None: 3 * sizes[None]}
    by_source = {r["source"]: r["target"] for r in mix.sources.collect()}
    assert by_source == pytest.approx(targets)
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(sizes.values()), abs=2)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    again = mixing.document_shares(mixing.mix_sources(odd_documents, block_words=100)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_every_stretch_of_the_mix_has_its_shares(spark):
    documents = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 20).alias("text"), F.when(F.col("id") < 3000, "a").otherwise("b").alias("source")
    )
    slots = mixing.mix_sources(documents, block_words=50).pieces.select("slot", "source_no").distinct()
    for low in (0, 600, 1200):
        share = slots.filter(F.col("slot").between(low, low + 599)).agg(F.avg((F.col("source_no") == 1).cast("int"))).first()[0]
        assert abs(share - 1 / 3) < 0.02


def test_mixed_documents_repeat_and_cut_texts(odd_documents, odd_rows):
    mix = mixing.mix_sources(odd_documents, block_words=100)
    rows = mixing.mixed_documents(odd_documents, mix).collect()
    taken = {r["doc_id"]: r["taken"] for r in mixing.document_shares(mix).groupBy("doc_id").agg(F.sum("taken").alias("taken")).collect()}
    found = Counter()
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in rows:
        assert texts[r["doc_id"]].startswith(r["text"])
        found[r["doc_id"]] += len(r["text"].split())
    assert found == {i: n for i, n in taken.items() if n}


def test_mixing_an_empty_table(no_documents):
    mix = mixing.mix_sources(no_documents)
    assert mixing.document_shares(mix).count() == 0
    assert mixing.mixed_documents(no_documents, mix).count() == 0


def keyed(documents):
    return documents.select("doc_id", sharding.order_key(F.col("text"), F.col("doc_id")).alias("key"), F.lit(100).cast("long").alias("size"))


def test_shards_are_even_and_slots_gapless(spark):
    # A third of the rows share one text, and cannot stay in one shard of ten.
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    rows = keyed(documents)
    dealt = sharding.assign_shards(rows, sharding.find_boundaries(rows, 10)).cache()
    assert dealt.count() == 6000
    assert sharding.largest_deviation(dealt) <= 0.05
    for r in dealt.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last")).collect():
        assert r["n"] == r["slots"] == r["last"] + 1


def test_written_shards_hold_every_row(spark, odd_documents, no_documents):
    folder = new_work_dir(spark, "shards")
    sharding.write_shards(odd_documents, folder, 3, files_per_shard=2)
    back = spark.read.parquet(folder)
    assert back.drop("shard").exceptAll(odd_documents).count() == 0
    assert back.count() == odd_documents.count()
    rows = keyed(no_documents)
    assert sharding.assign_shards(rows, sharding.find_boundaries(rows, 4)).count() == 0


def test_published_shards_hold_all_documents(spark, small):
    rows = queries.document_shards(spark, small, shards=5).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in read_table(spark, small, "documents").collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    slots, sizes, shards_of = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        shards_of[texts[r["doc_id"]]].add(r["shard"])
    assert len(rows) == len(texts) and sorted(slots) == list(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Each of a shard's two boundaries is off by 2% or by half of a document.
    mean, largest = sum(sizes.values()) / 5, max(r["size"] for r in rows)
    assert all(abs(size - mean) <= max(2 * 0.02 * mean, largest) for size in sizes.values())
    assert sum(len(s) > 1 for s in shards_of.values()) <= 4
