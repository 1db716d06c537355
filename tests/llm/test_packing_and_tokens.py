import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm import packing, syncmers, token_codes
from orderflow.llm.tokens import TextEncoder
from orderflow.session import new_work_dir


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("name", "keeps_spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_cached_words_give_the_tokenizers_own_ids(name, keeps_spaces, odd_rows):
    encoder = TextEncoder(path(name), keeps_spaces, cached_words=3)
    plain = Tokenizer.from_file(path(name))
    plain.encode_special_tokens = True
    texts = [row[1] or "" for row in odd_rows] + [
        "a  b", " a", "a ", "a\n b", "a\n\n\nb", "a\tb", "a b c", "a  b", "it's John's, isn't it?", "ÀÉ Straße. n't", "<|endoftext|> x",
        "é a", "A.B,C", "\nfirst", "x\x1cy z", "a\r\nb", "ΑΣ ΣΑΣ.", "İstanbul",
    ]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_only_recurring_words_are_kept():
    encoder = TextEncoder(path("byte_bpe_50k.json"), keeps_spaces=True)
    before = encoder.encode(b"one two three four five")
    assert len(encoder.known) == 0
    assert encoder.encode(b"one two three four five") == before
    assert len(encoder.known) == 5


def test_packing_keeps_every_token_once(odd_documents, odd_rows):
    pieces = packing.token_pieces(odd_documents, path("byte_bpe_50k.json"), capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = sum(len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in odd_rows)
    assert sum(r["length"] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == 64 or r["piece"] == 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * -(-expected // 64) + 1


def test_packed_rows_hold_the_token_ids(odd_documents, odd_rows):
    rows = packing.pack(packing.token_pieces(odd_documents, path("byte_bpe_50k.json"), capacity=64), capacity=64).collect()
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]].extend(np.frombuffer(r["ids"], "<u4").tolist())
    once = [r for r in odd_rows if r[0] != 10]
    assert {i: found[i] for i, *_ in once} == {i: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for i, text, *_ in once}


def test_each_round_takes_the_smallest_gap_that_fits(spark):
    rows = spark.createDataFrame(
        [(True, 10, 1), (True, 7, 2), (True, 7, 3), (True, 3, 4), (False, 7, 5), (False, 6, 6), (False, 6, 7), (False, 4, 8), (False, 11, 9)],
        "is_gap boolean, size long, id long",
    )
    found = {r["id"]: r["other_size"] for r in packing.match_round(rows).filter("not is_gap").collect()}
    assert found == {9: None, 5: 7, 6: 7, 7: 10, 8: None}


def test_many_short_rows_need_few_rounds(spark, monkeypatch):
    rounds = []
    match_round = packing.match_round
    monkeypatch.setattr(packing, "match_round", lambda rows: rounds.append(1) or match_round(rows))
    lengths = F.when(F.col("id") % 5 < 3, 1).when(F.col("id") % 5 == 3, 3).otherwise(F.col("id") % 200 + 1)
    rows = packing.pack(spark.range(20000).select("id", lengths.alias("length")), capacity=1024).collect()
    assert sorted(r["id"] for r in rows) == list(range(20000))
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    assert len(ends) <= 1.01 * sum(r["length"] for r in rows) / 1024 + 1
    assert len(rounds) <= 40


def test_packing_an_empty_table(no_documents):
    assert packing.pack(packing.token_pieces(no_documents, path("byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
def test_token_codes_round_trip_and_random_access(count):
    ids = (np.random.default_rng(count).pareto(0.3, count) * 10).clip(0, 2**32 - 1).astype("<u4")
    codes = token_codes.TokenCodes(token_codes.encode_ids(ids))
    assert codes.all().tolist() == ids.tolist()
    assert [codes[i] for i in range(0, count, 7)] == ids[::7].tolist()
    with pytest.raises(IndexError):
        codes[count]


def test_token_files_give_back_every_document(spark, odd_documents, odd_rows, no_documents):
    plain = Tokenizer.from_file(path("word_bpe_49k.json"))
    folder = new_work_dir(spark, "token-files")
    token_codes.write_token_files(odd_documents, folder, path("word_bpe_49k.json"), segment_tokens=100)
    segments = token_codes.read_token_files(spark, folder)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(odd_rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_codes.document_digests(segments).collect())) == expected
    empty = new_work_dir(spark, "token-files")
    token_codes.write_token_files(no_documents, empty, path("word_bpe_49k.json"))
    assert token_codes.document_digests(token_codes.read_token_files(spark, empty)).count() == 0


def test_large_ids_survive_beside_a_missing_one(spark):
    documents = spark.createDataFrame([(2**53 + 1, "a b"), (None, "c"), (2**62 + 1, None)], "doc_id long, text string").coalesce(1)
    files = new_work_dir(spark, "large-ids")
    token_codes.write_token_files(documents, files, path("word_bpe_49k.json"))
    results = [
        packing.pack(packing.token_pieces(documents, path("byte_bpe_50k.json"))),
        token_codes.document_digests(token_codes.read_token_files(spark, files)),
        syncmers.compare_texts(documents, []),
    ]
    assert all({r["doc_id"] for r in found.collect()} == {2**53 + 1, None, 2**62 + 1} for found in results)
