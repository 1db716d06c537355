"""Steps that several corpus operations share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import new_work_dir

# White space between words: the blank and the control characters 9 to 13.
BLANKS = "\t\n\x0b\x0c\r "
BLANK_PATTERN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs no earlier step, and steps
    that use the rows several times compute them once."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text (none for NULL): its longest runs without blanks."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_PATTERN))


def with_start(df: DataFrame, value: str, group: Sequence[str], bucket: str, order: Sequence[str]) -> DataFrame:
    """Add ``start``: the sum of ``value`` over all earlier rows of the group.

    Rows are ordered by ``bucket``, then ``order``. A group is never gathered
    in one task: each bucket sums its own rows, and one row per bucket carries
    the sums across buckets. Group and bucket columns must not be NULL."""
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("bucket_sum"))
        .select(*keys, F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)).alias("bucket_start"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, keys)
        .withColumn("start", F.col("bucket_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("bucket_start")
    )
