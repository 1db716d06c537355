"""Rows are combined by key after one shuffle, and before it for frequent keys."""

import pytest
from pyspark.sql import functions as F
from orderflow.operators.dealing import combine_by_key


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_rows", [10, 100_000])
def test_every_row_counts_whether_its_key_is_frequent_or_not(spark, hot_rows):
    # Key 0 has half of the rows, and every 7th key is NULL.
    key = F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    rows = spark.range(1000).select(key.alias("key"), "id")
    found = combine_by_key(rows, ["key"], lambda part: part.groupBy("key").agg(F.count("*"), F.sum("id")), hot_rows)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        map(tuple, rows.groupBy("key").agg(F.count("*"), F.sum("id")).collect()), key=str
    )
    assert ("Union" in plan_text(found)) == (hot_rows == 10)
