"""Row-level change feed between two snapshots of a keyed table.

One full outer join on the key (NULL-safe), then each joined row emits
nothing (unchanged), one row (insert or delete) or two rows (update pre- and
post-image). Columns compare NULL-safely and NaN equals NaN, so an unchanged
row never shows up as an update. Applying the feed to the old snapshot
gives the new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPES = ("insert", "delete", "update_preimage", "update_postimage")


def snapshot_diff(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    columns = new.columns
    o = old.select(*columns, F.lit(True).alias("_present")).alias("o")
    n = new.select(*columns, F.lit(True).alias("_present")).alias("n")
    on = reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key])
    return row_changes(o.join(n, on, "full_outer"), columns, key, F.col("o._present").isNotNull(), F.col("n._present").isNotNull())


def row_changes(pairs: DataFrame, columns: Sequence[str], key: Sequence[str], in_old: Column, in_new: Column) -> DataFrame:
    """The feed from one row per key that holds its old row as ``o`` and its new
    one as ``n``; ``in_old`` and ``in_new`` tell which of them are there."""
    others = [c for c in columns if c not in key]
    same = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in others], F.lit(True))

    def image(change_type: str, side: str):
        return F.struct(F.lit(change_type).alias("change_type"), *[F.col(f"{side}.{c}").alias(c) for c in columns])

    images = (
        F.when(in_old & ~in_new, F.array(image("delete", "o")))
        .when(~in_old & in_new, F.array(image("insert", "n")))
        .otherwise(F.array(image("update_preimage", "o"), image("update_postimage", "n")))
    )
    changed = pairs.filter((in_old != in_new) | (in_old & ~same))
    return changed.select(F.explode(images).alias("c")).select("c.*")


def apply_feed(old: DataFrame, feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply a change feed to a snapshot: drop deleted and pre-image keys,
    add inserted and post-image rows."""
    columns = old.columns
    removed = feed.filter(F.col("change_type").isin("delete", "update_preimage")).select(*key)
    added = feed.filter(F.col("change_type").isin("insert", "update_postimage")).select(*columns)
    on = reduce(lambda a, b: a & b, [old[k].eqNullSafe(removed[k]) for k in key])
    return old.join(removed, on, "left_anti").unionByName(added)
