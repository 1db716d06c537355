"""Readers for the stored input tables.

Every reader takes the folder that holds the tables as an argument and reads
one Parquet table per name (``<dir>/<name>.parquet``). Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw order event: the landed columns plus the JSON of values that did
# not fit them. Every field is nullable.
RAW_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", IntegerType()),
        StructField("InvoiceDate", StringType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", LongType()),
        StructField("Country", StringType()),
        StructField("order_status", StringType()),
        StructField("event_source", StringType()),
        StructField("ingest_batch_id", StringType()),
        StructField("ingest_ts", TimestampType()),
        StructField("promo_code", StringType()),
        StructField("_rescued_data", StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
# The 13 columns a landing CSV file is expected to carry.
LANDED_COLUMNS = RAW_COLUMNS[:-1]

# The change-log / latest-state row.
CHANGE_SCHEMA = StructType(
    [
        StructField("order_line_key", StringType()),
        StructField("cdc_sequence_ts", TimestampType()),
        StructField("cdc_sequence_batch_id", StringType()),
        StructField("cdc_operation", StringType()),
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("line_amount", DoubleType()),
        StructField("invoice_date_raw", StringType()),
        StructField("invoice_timestamp", TimestampType()),
        StructField("order_date", DateType()),
        StructField("country", StringType()),
        StructField("order_status", StringType()),
        StructField("event_source", StringType()),
        StructField("promo_code", StringType()),
        StructField("ingest_batch_id", StringType()),
        StructField("ingest_ts", TimestampType()),
        StructField("rescued_data", StringType()),
        StructField("has_rescued_data", BooleanType()),
        StructField("is_return", BooleanType()),
    ]
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]
# Columns that hold SHA-256 hex digests.
DIGEST_COLUMNS = ["order_line_key"]

LANDING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_ts", TimestampType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order events, projected onto the fixed raw schema."""
    df = read_table(spark, base_dir, "order_events")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_lines").select(LANDING_LINES_SCHEMA.fieldNames())


def read_stored_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """A latest-state table stored by an earlier run, in change-log layout."""
    df = read_table(spark, base_dir, "order_lines_state")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA.fields])
