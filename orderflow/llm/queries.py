"""The corpus operations, each applied to a whole stored table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import language_id, mixing, packing, quality_rules, sharding, simhash, subword_lm, token_codes, toxicity, vector_codes, warc
from orderflow.llm.shared import stored
from orderflow.session import new_work_dir
from orderflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words that a weighted mix of all sources takes."""
    return mixing.document_shares(mixing.mix_sources(read_table(spark, sf_dir, "documents")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; every fifth is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score(documents, toxicity.fit(documents, labels.filter(_fold("doc_id", 5) != 0)))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of learned rules."""
    statistics = stored(quality_rules.text_statistics(read_table(spark, sf_dir, "documents")), "quality-statistics")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(statistics.join(labels, "doc_id"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"), quality_rules.verdict(rules).alias("kept"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; every fourth is held out."""
    documents = read_table(spark, sf_dir, "documents")
    network = language_id.fit(documents.filter(_fold("doc_id", 4) != 2))
    return language_id.identify(documents.select("doc_id", "text"), network).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to files and describe what is read back."""
    path = new_work_dir(spark, "token-files")
    token_codes.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_codes.document_digests(token_codes.read_token_files(spark, path))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Write all documents to shards of nearly equal bytes and describe the
    rows read back from them."""
    documents, path = read_table(spark, sf_dir, "documents").select("doc_id", "text"), new_work_dir(spark, "shards")
    sharding.write_shards(documents, path, shards)
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.schema(f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, shard int").parquet(path)
    described = stored(
        rows.select(
            "doc_id",
            sharding.row_bytes(text).alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            "shard",
            sharding.order_key(F.col("text"), F.col("doc_id")).alias("key"),
        ),
        "shard-rows",
    )
    return sharding.with_slots(described).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe the records read back."""
    path = new_work_dir(spark, "warc")
    pages = read_table(spark, sf_dir, "pages")
    warc.write_archives(warc.with_originals(pages), path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type)
    )


def vector_code_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all vectors in 16 bytes each and sum the errors per label."""
    compressed = vector_codes.compress(read_table(spark, sf_dir, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, compressed.codebooks.ravel().tolist())).encode()).hexdigest()
    summed = vector_codes.with_group_sum(compressed.codes, "error", "label", "label_error")
    return summed.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every text is; every tenth is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    learned = _fold("doc_id", 10) != 0
    counts = subword_lm.count_words(documents, learned)
    model = subword_lm.fit(counts, documents.filter(learned).count(), tokenizer_file("piece_bpe_32k.model"))
    scored = subword_lm.score(documents, subword_lm.score_words(counts, model), model)
    return scored.select(
        "doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
