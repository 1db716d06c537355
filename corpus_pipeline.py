"""Prepare a corpus for training: identify languages, filter by quality, drop
near duplicates, mix the sources and pack the documents into sequences.

Every stage takes all documents that the one before it kept. Stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import language_id, mixing, packing, quality_rules, simhash
from orderflow.llm.queries import tokenizer_file
from orderflow.llm.shared import stored
from orderflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and so without a language; set ``lang``
    where it is missing."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    known = language_id.identify(rows, language_id.fit(docs)).filter("language.score > 0")
    lang = F.coalesce("document.lang", "language.lang")
    return known.select([lang.alias(c) if c == "lang" else F.col("document").getField(c).alias(c) for c in docs.columns])


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or a learned quality rule.

    Every row is judged by its own text, also if its id is NULL or reused."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    statistics = stored(quality_rules.text_statistics(rows, keep=("document", "doc_id")), "quality-statistics")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(statistics.drop("document").join(labels, "doc_id"))
    return statistics.filter(quality_rules.verdict(rules)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents until sources meet their targets."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their token ids in sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language ID", identify_language),
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
