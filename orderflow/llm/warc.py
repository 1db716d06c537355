"""Web pages as WARC 1.0 archives: write them, and read them back in splits.

A reader that starts inside an archive cannot trust the words ``WARC/1.0``:
a payload may hold them. So every task lists the places where a record could
begin and where each such record would end. Following these links from the
start of the file reaches exactly the true records. Links are followed inside
each split first, then across splits by pointer jumping.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import stored, with_start

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
# The profile of records that stand for an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages (page_id, url, html) with ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is the original, to which the others refer. The groups are
    found on ids and digests alone; payloads stay where they are. Pages without
    an id, and repeated rows of the original, are originals too."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"))
    large = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "payload_digest")
    originals = large.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = stored(
        large.join(originals, "payload_digest")
        .filter("page_id <> original")
        .select("page_id", "payload_digest", F.col("original").alias("refers_to"))
        .distinct(),
        "warc-revisits",
    )
    return pages.join(revisits, ["page_id", "payload_digest"], "left")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``with_originals`` (page_id, url, html).

    NULL html is an empty payload, and a NULL url is left out. A revisit
    record keeps the HTTP header of its page but not the payload."""
    html, revisit = F.coalesce("html", F.lit("")), F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(html), F.lit(END)
    )
    url = F.regexp_replace("url", r"[\x00-\x20]", "")
    head = F.concat(
        F.lit("WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.when(revisit, f"\r\nWARC-Profile: {SAME_PAYLOAD}").otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length(html)),
    )
    record = F.concat(F.lit(MAGIC), head, F.lit(END), http, F.when(revisit, "").otherwise(html))
    pages.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(header: Column, name: str, value: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}: *{value}", 1)
    return F.when(found != "", found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, record_type, refers_to, payload_bytes and
    payload_digest, both of the full payload.

    The archives are cut at every ``WARC/1.0``, and each part is reduced to
    sizes and the digest of its payload at once. Only if a payload holds those
    words are the archives read again, for the parts of such payloads."""
    header_bytes = F.octet_length("header") + len(END)
    block = F.col("value").cast("binary").substr(F.col("block_from") + 1, F.coalesce("length", F.lit(0)).cast("int"))
    parts = (
        _parts(spark, path)
        .withColumn("size", F.octet_length("value").cast("long"))
        .withColumn("header", F.substring_index("value", END, 1))
        .withColumn("length", _field(F.col("header"), "Content-Length", r"(\d{1,18})").cast("long"))
        .withColumn("length", F.when(header_bytes <= F.col("size"), F.col("length")))
        .withColumn("block_from", header_bytes)
        .withColumn("whole", F.coalesce(F.col("block_from") + F.col("length") <= F.col("size"), F.lit(False)))
    )
    slim = parts.select(
        "file",
        "split",
        "row",
        (F.col("size") + len(MAGIC)).alias("bytes"),
        "length",
        "block_from",
        F.when(F.col("length").isNotNull(), F.col("header")).alias("header"),
        F.when(F.col("whole"), _payload(block)).alias("payload"),
    )
    slim = stored(slim, "warc-parts")
    placed = (
        with_start(slim, "bytes", ["file"], "split", ["row"])
        .withColumn("at", F.col("start") - len(MAGIC))
        .withColumn("next", F.col("start") + F.col("block_from") + F.col("length") + len(END))
    )
    placed = stored(placed, "warc-places")
    records = placed.join(true_records(placed.filter("at >= 0 and length is not null").select("file", "split", "at", "next")), ["file", "at"])
    whole, cut = records.filter("payload is not null").select("header", "payload"), records.filter("payload is null")
    if not cut.isEmpty():
        whole = whole.unionByName(_join_cut(spark, path, placed, cut).select("header", _payload(F.col("block")).alias("payload")))
    return whole.select(
        _field(F.col("header"), "WARC-Record-ID", r"<urn:page:([^>]*)>").alias("page_id"),
        _field(F.col("header"), "WARC-Type", r"(\w+)").alias("record_type"),
        _field(F.col("header"), "WARC-Refers-To", r"<urn:page:([^>]*)>").alias("refers_to"),
        F.when(_field(F.col("header"), "WARC-Type", r"(\w+)") == "revisit", F.col("payload.declared"))
        .otherwise(F.col("payload.bytes"))
        .alias("payload_bytes"),
        F.when(_field(F.col("header"), "WARC-Type", r"(\w+)") == "revisit", _field(F.col("header"), "WARC-Payload-Digest", r"sha1:(\w+)"))
        .otherwise(F.col("payload.digest"))
        .alias("payload_digest"),
    )


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The text between the words that begin a record, with its file and
    split; ``row`` rises within a split."""
    return (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            "value",
        )
    )


def _payload(block: Column) -> Column:
    """Sizes and digest of the payload in an HTTP response block."""
    http = F.substring_index(block.cast("string"), END, 1)
    body = F.octet_length(http) + len(END)
    return F.struct(
        (F.octet_length(block) - body).cast("long").alias("bytes"),
        _field(http, "Content-Length", r"(\d{1,18})").cast("long").alias("declared"),
        F.sha1(block.substr(body + 1, F.octet_length(block))).alias("digest"),
    )


def _join_cut(spark: SparkSession, path: str, placed: DataFrame, cut: DataFrame) -> DataFrame:
    """Put the blocks of ``cut`` records together from the parts they span.
    Parts are found again by their number within their split."""
    number = (F.col("row") - F.min("row").over(Window.partitionBy("file", "split"))).alias("number")
    heads = cut.select("file", "start", F.col("start").alias("head"), F.col("next").alias("head_next"))
    needed = (
        placed.select("file", "split", "start", number)
        .join(heads, ["file", "start"], "left")
        .withColumn("head", F.when(F.col("head").isNotNull(), F.struct("head", "head_next")))
        .withColumn("head", F.max("head").over(Window.partitionBy("file").orderBy("start")))
        .filter("start < head.head_next")
        .select("file", "split", "number", "start", F.col("head.head").alias("head"))
    )
    first = _parts(spark, path).groupBy("file", "split").agg(F.min("row").alias("first"))
    texts = (
        _parts(spark, path)
        .join(first, ["file", "split"])
        .withColumn("number", F.col("row") - F.col("first"))
        .join(needed, ["file", "split", "number"])
        .groupBy("file", F.col("head").alias("start"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
        .select("file", "start", F.array_join("parts.value", MAGIC).alias("joined"))
    )
    block = F.col("joined").cast("binary").substr(F.col("block_from") + 1, F.col("length").cast("int"))
    return cut.drop("payload").join(texts, ["file", "start"]).withColumn("block", block)


def _last_inside(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """For each record of one split, where its chain leaves the split."""
    index = np.searchsorted(at, following)
    inside = (index < len(at)) & (at[np.minimum(index, len(at) - 1)] == following)
    leaves, jump = following.copy(), np.where(inside, index, np.arange(len(at)))
    while inside.any():
        leaves, inside, jump = leaves[jump], inside & inside[jump], jump[jump]
    return leaves


def true_records(candidates: DataFrame) -> DataFrame:
    """The rows ``file``, ``at`` of ``candidates`` (file, split, at, next) that
    a chain of records reaches from offset 0 of their file."""

    def leave(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        return rows.assign(next=_last_inside(rows["at"].to_numpy(), rows["next"].to_numpy()))

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        at, following, reached = (rows[c].to_numpy() for c in ("at", "next", "reached"))
        due = set(at[reached].tolist())
        for here, there in zip(at.tolist(), following.tolist()):
            if here in due:
                due.add(there)
        return rows.loc[[x in due for x in at.tolist()], ["file", "at"]]

    places = candidates.select("file", F.col("at").alias("next"))
    jumps = stored(
        candidates.groupBy("file", "split").applyInPandas(leave, candidates.schema).select("file", "at", "next"), "warc-jumps"
    )
    entries = candidates.filter("at = 0").select("file", "at")
    jumps = stored(jumps.join(places, ["file", "next"], "left_semi").select("file", "at", "next"), "warc-jumps")
    while not jumps.isEmpty():
        reached = entries.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        entries = stored(entries.unionByName(reached).distinct(), "warc-entries")
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("onward"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("onward").alias("next")), "warc-jumps")
    marked = candidates.join(entries.withColumn("reached", F.lit(True)), ["file", "at"], "left").select(
        "file", "split", "at", "next", F.coalesce("reached", F.lit(False)).alias("reached")
    )
    return marked.groupBy("file", "split").applyInPandas(follow, "file string, at long")
