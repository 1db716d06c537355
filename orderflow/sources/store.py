"""Versioned Parquet tables.

Each write of a table adds a new version folder under ``<root>/<name>/``;
readers see the newest committed version (one with a ``_SUCCESS`` marker).
Replacing a table therefore never deletes the previous contents: a job that
fails before or during a write leaves the published version in place, and
the previous version stays readable for change feeds. Old versions are left
for the owner of the folder to expire.

Writes can be clustered: rows are range-partitioned and sorted on the
clustering columns so Parquet min/max statistics let readers skip files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import full_digest, short_digest
from orderflow.sources.tables import DIGEST_COLUMNS

_SUCCESS = "_SUCCESS"
# It halves hex digests, which the default compression leaves as they are.
COMPRESSION = "zstd"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of sub-folders of ``path``, sorted; none if it does not exist."""
    fs, jpath, _ = _hadoop(spark, path)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def list_committed_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of sub-folders of ``path`` that hold a committed write, sorted."""
    return [name for name in list_dirs(spark, path, prefix) if is_committed(spark, f"{path}/{name}")]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed write (a ``_SUCCESS`` marker)."""
    fs, jpath, jvm = _hadoop(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(jpath, _SUCCESS)))


def clustered(df: DataFrame, cluster_by: Sequence[str] | None, bounded: bool = False, in_ranges: bool = False) -> DataFrame:
    """Range-partition and sort on the clustering columns. A table whose
    size is bounded by construction (a few dozen audit rows) is sorted into
    one partition instead, skipping the sampling job and the shuffle. Rows that
    come ``in_ranges`` of these columns are only sorted."""
    if not cluster_by:
        return df
    if bounded:
        return df.coalesce(1).sortWithinPartitions(*cluster_by)
    if in_ranges:
        return df.sortWithinPartitions(*cluster_by)
    # Digests are most of a row's bytes, so they are shuffled in half their length.
    digests = [c for c, kind in df.dtypes if c in DIGEST_COLUMNS and kind == "string"]
    short = df.withColumns({c: short_digest(c) for c in digests})
    # Rows equal in the clustering columns can go to several partitions.
    ranged = short.repartitionByRange(*cluster_by, F.xxhash64(*df.columns))
    return ranged.withColumns({c: full_digest(c) for c in digests}).sortWithinPartitions(*cluster_by)


class TableStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        return list_committed_dirs(self.spark, self.path(name), prefix="v")

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] | None = None,
        metrics: Sequence[Column] | None = None,
        bounded: bool = False,
        in_ranges: bool = False,
    ) -> dict[str, int]:
        """Publish ``df`` as the newest version of ``name``.

        ``metrics`` (aggregate expressions) are observed on the written rows
        in the same pass and returned. They are attached after the range
        partitioning, whose sampling job would otherwise count rows twice.
        ``bounded`` marks a table small by construction, ``in_ranges`` rows that
        need no shuffle for the clustering (see :func:`clustered`)."""
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        out = clustered(df, cluster_by, bounded, in_ranges)
        observation = None
        if metrics:
            observation = Observation(f"{name}_{version}")
            out = out.observe(observation, *metrics)
        out.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
        return {k: int(v) for k, v in observation.get.items()} if observation else {}

    def read(self, name: str, back: int = 0) -> DataFrame:
        """The newest version (``back=0``) or an earlier one (``back=1``...)."""
        versions = self.versions(name)
        if len(versions) <= back:
            raise FileNotFoundError(f"table {name!r} has no version {back} back under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/{versions[-1 - back]}")
