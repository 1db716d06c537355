"""Bring the rows of each key together once, before they are combined.

Combining before the shuffle sorts all rows of a task by key when the aggregates
are too wide for a hash table, and large tasks then spill nearly all they read.
That pays only for keys that repeat very often.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_by_key(rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame], hot_rows: int = 100_000, in_ranges: bool = False) -> DataFrame:
    """``combine``, which aggregates by ``keys`` and perhaps more columns, over
    all ``rows``.

    Rows are dealt to tasks by key and combined there. Only keys with more than
    about ``hot_rows`` rows are combined before the shuffle too, so no task gets
    all rows of a frequent key. A sample finds these keys; every row is combined
    whether it finds them or not. With ``in_ranges``, tasks get ranges of keys, so
    the result needs no second shuffle to be stored in their order."""
    share = min(1.0, 1000 / hot_rows)
    key = F.xxhash64(*keys)
    sampled = rows.sample(share, seed=1).groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    hot = [r["key"] for r in sampled.filter(F.col("rows") > share * hot_rows).collect()]

    def dealt(part: DataFrame) -> DataFrame:
        return part.repartitionByRange(*keys) if in_ranges else part.repartition(*keys)

    if not hot:
        return combine(dealt(rows))
    return combine(dealt(rows.filter(~key.isin(hot)))).unionByName(combine(rows.filter(key.isin(hot))))
