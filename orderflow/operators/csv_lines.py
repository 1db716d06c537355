"""Parse CSV text lines against their file's header, rescuing misfits.

Input rows carry a data ``line`` and its file's ``header`` line (plus any
columns to keep, such as ``file_name``). Everything is a built-in expression,
so parsing is a stateless projection that runs on executors, in batch or in a
stream, with no per-row Python.

Rules:

* fields split on commas outside double-quoted sections; a doubled quote
  inside a quoted section is a literal quote; an unterminated quote runs to
  the end of the line;
* quoted fields are unquoted, values are not trimmed, an empty field is NULL;
* columns match header names exactly (the first occurrence of a repeated
  name wins); a column missing from the header is NULL;
* typed columns must fit their type exactly, otherwise the column is NULL and
  the raw text goes to the rescued-data object, as do non-empty values of
  columns outside the expected set;
* a line whose field count differs from its header's, or that is not valid
  UTF-8, is malformed: all columns NULL and the whole line rescued as
  ``_corrupt_record``, with a replacement character for bytes that can't be
  read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, TimestampType

from orderflow.sources.tables import LANDED_COLUMNS, RAW_SCHEMA

# A field and the comma that ends it: text without quotes and commas, and whole
# quoted sections (the line is first given an even quote count). Every character
# is read once.
_FIELD = '((?:[^",]++|"[^"]*+")*+),'
INT_PATTERN = r"^-?[0-9]+(\.0+)?$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CORRUPT_RECORD = "_corrupt_record"

# Expected landed columns and their types (the raw schema without the rescue
# column).
LANDED_TYPES: dict[str, DataType] = {f.name: f.dataType for f in RAW_SCHEMA.fields if f.name in LANDED_COLUMNS}


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    balanced = F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    return F.regexp_extract_all(F.concat(balanced, F.lit(",")), F.lit(_FIELD), F.lit(1))


def field_count(line: Column) -> Column:
    """Commas outside double-quoted sections plus one."""
    return F.size(split_fields(line))


def unquote_field(x: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; empty -> NULL."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(x.substr(F.lit(2), F.length(x) - F.lit(2)), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(x)
    return F.when(value != F.lit(""), value)


def field_values(line: Column) -> Column:
    """The unquoted values of a line; empty fields are NULL."""
    return F.transform(split_fields(line), unquote_field)


def typed_value(text: Column, data_type: DataType) -> Column:
    """``text`` converted to ``data_type``, or NULL when it does not fit."""
    if isinstance(data_type, (IntegerType, LongType)):
        whole = F.when(text.rlike(INT_PATTERN), text.try_cast("decimal(38,10)"))
        return whole.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    if isinstance(data_type, TimestampType):
        return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))
    return text


def _value_of(name: str) -> Column:
    """The value under header column ``name`` (first occurrence), or NULL."""
    pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("_values"), pos))


def parse_csv_rows(
    rows: DataFrame,
    keep: Sequence[str] = (),
    types: Mapping[str, DataType] = LANDED_TYPES,
) -> DataFrame:
    """Typed columns plus ``_rescued_data`` (JSON text) and ``_rescued_map``
    (the same entries as a map) for rows with ``header`` and ``line``."""
    staged = rows.select(
        *keep,
        F.make_valid_utf8("line").alias("_line"),
        field_values(F.make_valid_utf8("header")).alias("_names"),
        field_values(F.col("line")).alias("_values"),
        F.is_valid_utf8("line").alias("_readable"),
    ).withColumn("_malformed", (F.size("_names") != F.size("_values")) | ~F.col("_readable"))

    texts = staged.select(
        *keep,
        "_line",
        "_names",
        "_values",
        "_malformed",
        *[_value_of(name).alias(f"_text_{n}") for n, name in enumerate(types)],
    )

    # Header names may hold any character, so texts are found by number.
    text = {name: F.col(f"_text_{n}") for n, name in enumerate(types)}
    typed = {name: typed_value(text[name], t) for name, t in types.items()}
    misfits = [
        F.when(text[name].isNotNull() & typed[name].isNull(), F.struct(F.lit(name).alias("k"), text[name].alias("v")))
        for name, t in types.items()
        if not isinstance(t, StringType)
    ]
    known = F.array(*[F.lit(name) for name in types])
    entries = F.arrays_zip(F.col("_names").alias("k"), F.col("_values").alias("v"))
    extras = F.filter(
        entries,
        lambda e, i: e["v"].isNotNull()
        & ~F.array_contains(known, e["k"])
        & (F.array_position(F.col("_names"), e["k"]) == i + 1),
    )
    rescued = F.concat(F.filter(F.array(*misfits), lambda e: e.isNotNull()), extras)
    rescued_map = F.when(F.col("_malformed"), F.create_map(F.lit(CORRUPT_RECORD), F.col("_line"))).otherwise(
        F.map_from_entries(rescued)
    )
    parsed = texts.select(
        *keep,
        *[F.when(~F.col("_malformed"), typed[name]).alias(name) for name in types],
        rescued_map.alias("_all_rescued"),
    )
    nonempty = parsed.withColumn("_rescued_map", F.when(F.size("_all_rescued") > 0, F.col("_all_rescued"))).drop("_all_rescued")
    return nonempty.withColumn("_rescued_data", F.to_json("_rescued_map"))


def raw_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed rows in the raw-table layout (13 columns and ``_rescued_data``)."""
    return parsed.select(*keep, *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])
