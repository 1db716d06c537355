"""The CSV landing folder.

Landed files are read with Spark's text source, so a large file is split and
read by many tasks. Only the task that reads a file's beginning sees its
header; headers are therefore gathered into a table with one row per file,
which is joined to the lines. Lines are parsed by built-in expressions.

A stream over the folder records which files were read, so each file is read
exactly once across runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.csv_lines import parse_csv_rows, raw_rows
from orderflow.sources.batches import read_batches, write_batch
from orderflow.sources.tables import RAW_SCHEMA

CSV_GLOB = "*.csv"


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != F.lit("")))


def with_headers(landing_lines: DataFrame) -> DataFrame:
    """Attach each file's header (its line 1) to its lines.

    One row per file on the header side; adaptive execution broadcasts it
    when it is small enough and splits a skewed file's partition otherwise."""
    headers = landing_lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return landing_lines.join(headers, "file_name")


def parse_landed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines with headers -> raw-table rows."""
    return raw_rows(parse_csv_rows(data_lines(lines), keep=keep), keep=keep)


def mark_headers(text: DataFrame) -> DataFrame:
    """``path``, ``line`` and ``is_header`` of lines read by the text source.

    A task reads the blocks of files one after the other and each from its
    beginning, so a header is the row with which a block at offset 0 begins.
    No expression can see the row before it; the test is made on whole Arrow
    columns and leaves the lines as they are."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)
        for batch in batches:
            if not batch.num_rows:
                continue
            path, start = batch["path"], batch["block_start"]
            begins = np.ones(batch.num_rows, bool)
            begins[0] = (path[0].as_py(), start[0].as_py()) != last
            begins[1:] = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1]))
            last = (path[-1].as_py(), start[-1].as_py())
            is_header = pc.and_(pa.array(begins), pc.equal(start, 0))
            yield pa.record_batch([path, batch["line"], is_header], ["path", "line", "is_header"])

    named = text.select("path", "block_start", F.col("value").alias("line"))
    return named.mapInArrow(mark, "path string, line string, is_header boolean")


def landed_rows(text: DataFrame) -> DataFrame:
    """Lines read by :func:`read_landing_text` -> raw-table rows."""
    # A regular expression would repair unreadable bytes, which are to be found.
    ended = F.when(F.endswith("line", F.lit("\r")), F.left("line", F.length("line") - 1)).otherwise(F.col("line"))
    lines = mark_headers(text).withColumn("line", ended)
    headers = lines.filter("is_header").select("path", F.col("line").alias("header"))
    rows = lines.filter((~F.col("is_header")) & (F.col("line") != F.lit(""))).join(headers, "path")
    return raw_rows(parse_csv_rows(rows))


def _text(reader, landing_dir: str, pattern: str) -> DataFrame:
    lines = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return lines.load(landing_dir).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block_start")
    )


def read_landing_text(spark: SparkSession, landing_dir: str, pattern: str = CSV_GLOB) -> DataFrame:
    """The lines of all files in the landing folder and the folders in it."""
    return _text(spark.read, landing_dir, pattern)


def stream_landing_text(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, pattern: str = CSV_GLOB
) -> DataFrame:
    """The same as a stream; each new file is picked up once."""
    # Late files keep old modification times; do not age them out.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _text(reader, landing_dir, pattern)


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    pattern: str = CSV_GLOB,
) -> StreamingQuery:
    """Append the rows of newly landed files to the raw table and stop.

    A Structured Streaming query with an ``availableNow`` trigger: each run
    reads only files not read by an earlier run with the same checkpoint, and
    a micro-batch that runs again after a failure adds nothing. Read the table
    with :func:`read_ingested`. Returns the finished query."""
    lines = stream_landing_text(spark, landing_dir, max_files_per_trigger, pattern)
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(landed_rows(batch), raw_dir, batch_id) and None)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table that :func:`ingest_landing` has filled so far."""
    return read_batches(spark, raw_dir, RAW_SCHEMA)
