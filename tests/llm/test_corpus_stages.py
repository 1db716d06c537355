import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderflow.llm.queries import tokenizer_file
from orderflow.llm.shared import stored


def test_quality_stage_judges_every_row_by_its_own_text(spark, tmp_path):
    clean, short = " ".join(f"word{i}" for i in range(80)), "too short"
    rows = [(None, clean), (None, short), (1, clean), (1, short), (2, short)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.filter_quality(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, clean), (None, clean)]


def stage(name, spark, documents, folder):
    """The rows a stage returns, stored as the next stage would read them."""
    return stored(dict(corpus_pipeline.STAGES)[name](spark, documents, folder), "stage-test")


def test_language_stage_keeps_texts_with_letters(spark, odd_documents, tmp_path):
    kept = stage("language ID", spark, odd_documents, str(tmp_path))
    assert kept.columns == odd_documents.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert sorted(rows) == [1, 5, 6, 7, 8, 9, 11]
    before = {r["doc_id"]: r for r in odd_documents.collect()}
    for doc_id, row in rows.items():
        assert row["text"] == before[doc_id]["text"] and row["size"] == before[doc_id]["size"]
        assert row["lang"] == before[doc_id]["lang"] or (before[doc_id]["lang"] is None and row["lang"] in ("en", "de", "fr"))


def test_mix_stage_returns_documents(spark, odd_documents, tmp_path):
    mixed = stage("source mix", spark, odd_documents, str(tmp_path))
    assert mixed.columns == odd_documents.columns
    texts = {r["doc_id"]: (r["source"], r["text"]) for r in odd_documents.collect()}
    rows = mixed.collect()
    assert rows
    for r in rows:
        source, text = texts[r["doc_id"]]
        assert r["source"] == source and r["text"] in text


def test_packing_stage_fills_sequences_with_all_tokens(spark, odd_documents, tmp_path):
    packed = stage("packing", spark, odd_documents, str(tmp_path)).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
    encoder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = [len(encoder.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_documents.collect()]
    assert sum(ends.values()) == sum(ids)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, no_documents, tmp_path, name):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    result = stage(name, spark, no_documents, str(tmp_path))
    assert result.count() == 0
    if name != "packing":
        assert result.columns == no_documents.columns
