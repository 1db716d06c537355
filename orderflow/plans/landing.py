"""Reports on the CSV landing files and their ingestion.

The reports read the landing lines table (one row per text line of a landed
file); ingestion itself reads the files from the landing folder (see
:mod:`orderflow.sources.landing`). Both share the parser in
:mod:`orderflow.operators.csv_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, TimestampType

from orderflow.operators.csv_lines import (
    DOUBLE_PATTERN,
    TIMESTAMP_FORMAT,
    TIMESTAMP_PATTERN,
    field_count,
    field_values,
    parse_csv_rows,
)
from orderflow.session import new_work_dir, use_utc
from orderflow.sources.landing import data_lines, with_headers
from orderflow.sources.store import TableStore
from orderflow.sources.tables import LANDED_COLUMNS, read_landing_lines

# Candidate types, most specific first.
INFERRED_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}
_DIGITS = r"^-?[0-9]+$"


def _fits(value: Column) -> dict[str, Column]:
    return {
        "int": value.rlike(_DIGITS) & value.try_cast("int").isNotNull(),
        "bigint": value.rlike(_DIGITS) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DOUBLE_PATTERN) & value.try_cast("double").isNotNull(),
        "timestamp": value.rlike(TIMESTAMP_PATTERN)
        & F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT)).isNotNull(),
    }


def inferred_schema(lines: DataFrame) -> DataFrame:
    """One row per header column name: the most specific type all of its
    values fit, the files naming it and its value count."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.explode(F.array_distinct(field_values(F.col("line")))).alias("column_name")
    )
    files = headers.filter(F.col("column_name").isNotNull()).groupBy("column_name").agg(
        F.count_distinct("file_name").alias("files_count")
    )
    well_formed = data_lines(with_headers(lines)).filter(field_count(F.col("line")) == field_count(F.col("header")))
    values = well_formed.select(
        F.explode_outer(
            F.arrays_zip(field_values(F.col("header")).alias("n"), field_values(F.col("line")).alias("v"))
        ).alias("f")
    ).select(F.col("f.n").alias("column_name"), F.col("f.v").alias("value"))
    fits = _fits(F.col("value"))
    stats = (
        values.filter(F.col("value").isNotNull() & F.col("column_name").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("value_count"), *[F.bool_and(c).alias(f"_{t}") for t, c in fits.items()])
    )
    joined = files.join(stats, "column_name", "left")
    inferred = F.lit("string")
    for t in reversed(list(INFERRED_TYPES)[:-1]):
        inferred = F.when(F.coalesce(F.col(f"_{t}"), F.lit(False)), F.lit(t)).otherwise(inferred)
    return joined.select(
        "column_name",
        inferred.alias("inferred_type"),
        "files_count",
        F.coalesce(F.col("value_count"), F.lit(0)).cast("bigint").alias("value_count"),
    )


def stored_types(lines: DataFrame, store: TableStore, name: str = "landing_schema") -> dict[str, DataType]:
    """The column types of landed files, kept in table ``name`` of ``store``.

    The first run infers them from ``lines``; later runs take them up again,
    so types never change under a reader. Of names that differ in case alone,
    the one in most files is a column."""
    if not store.exists(name):
        store.write(name, inferred_schema(lines), ["column_name"], bounded=True)
    types: dict[str, DataType] = {}
    for r in store.read(name).orderBy(F.desc("files_count"), "column_name").collect():
        if r["column_name"].lower() not in map(str.lower, types):
            types[r["column_name"]] = INFERRED_TYPES[r["inferred_type"]]
    return types


def typed_rows(lines: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Data lines with a column for each of ``types``. Values that don't fit
    their type, and those of other columns, go to ``_rescued_data``."""
    return parse_csv_rows(data_lines(with_headers(lines)), keep=["file_name", "line_no"], types=types).drop("_rescued_map")


def file_report(lines: DataFrame) -> DataFrame:
    """Header layout, line counts, malformed lines and repeated content per file.

    Content identity is an order-aware fingerprint (line count and two sums
    of per-line hashes of line number and text), combined map-side, so no
    file's lines are gathered in one place; files sharing a fingerprint are
    then compared by landing time."""
    expected = F.array(*[F.lit(c) for c in LANDED_COLUMNS])
    joined = with_headers(lines)
    after_header = F.col("line_no") > 1
    nonempty = F.col("line") != F.lit("")
    per_file = joined.groupBy("file_name").agg(
        F.min("landed_ts").alias("landed_ts"),
        F.first("header").alias("header"),
        F.count_if(after_header & nonempty).alias("data_lines"),
        F.count_if(after_header & ~nonempty).alias("empty_lines"),
        F.count_if(after_header & nonempty & (field_count(F.col("line")) != field_count(F.col("header")))).alias(
            "malformed_lines"
        ),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("_h2"),
    )
    names = field_values(F.col("header"))
    first = F.min(F.struct("landed_ts", "file_name")).over(Window.partitionBy("_lines", "_h1", "_h2"))
    return per_file.select(
        "file_name",
        "landed_ts",
        "header",
        field_count(F.col("header")).cast("int").alias("column_count"),
        "data_lines",
        "empty_lines",
        "malformed_lines",
        (F.lit(len(LANDED_COLUMNS)) - F.size(F.array_intersect(expected, names))).cast("int").alias("missing_columns"),
        F.size(F.filter(names, lambda n: ~F.array_contains(expected, n))).cast("int").alias("extra_columns"),
        F.when(first["landed_ts"] < F.col("landed_ts"), first["file_name"]).alias("repeat_of"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    counted = data_lines(with_headers(lines)).select(
        "file_name",
        "line_no",
        "line",
        field_count(F.col("line")).cast("int").alias("fields"),
        field_count(F.col("header")).cast("int").alias("expected_fields"),
    )
    return counted.filter(F.col("fields") != F.col("expected_fields"))


def rescued_values(lines: DataFrame) -> DataFrame:
    """Per file and rescued field: rows and the smallest raw text."""
    parsed = parse_csv_rows(data_lines(with_headers(lines)), keep=["file_name"])
    # explode_outer: a plain explode makes the optimizer push a "map not
    # empty" filter below the parse, which would evaluate the parse twice.
    fields = parsed.select("file_name", F.explode_outer("_rescued_map").alias("field_name", "value")).filter(
        F.col("field_name").isNotNull()
    )
    return fields.groupBy("file_name", "field_name").agg(
        F.count(F.lit(1)).alias("rescued_rows"),
        F.min("value").alias("example_value"),
    )


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_landing_lines(spark, base_dir)


def infer_landing_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """A column type for every column name seen in landing headers."""
    return inferred_schema(_lines(spark, base_dir))


def landing_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout, line counts, malformed lines and repeats of each landed file."""
    return file_report(_lines(spark, base_dir))


def landing_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing lines that ingestion must rescue whole."""
    return malformed_lines(_lines(spark, base_dir))


def landing_rescued_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescued values per landed file and column."""
    return rescued_values(_lines(spark, base_dir))


def typed_landing_rows(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Landed rows with the column types that were inferred at the first run."""
    lines = _lines(spark, base_dir)
    return typed_rows(lines, stored_types(lines, store or TableStore(spark, new_work_dir(spark, "landing_schema"))))
