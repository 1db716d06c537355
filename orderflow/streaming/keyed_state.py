"""Change accumulators stored in buckets of keys.

The state of a key is its accumulator: the last delete included, so that an
older event that arrives later can't revive a deleted line, and merging events
that the state already holds changes nothing. Keys are dealt to buckets by a
hash. A micro-batch reads only the buckets of its own keys and writes them
anew beside the old ones; every bucket's newest copy is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import KEY, accumulate_changes, merge_accumulators
from orderflow.sources.batches import batch_folders, new_batch_folder
from orderflow.sources.store import list_dirs
from orderflow.sources.tables import CHANGE_SCHEMA


class KeyedState:
    """The accumulators under ``root``. The number of buckets is fixed when the
    state is first written; take one bucket per 100 MB or so of state."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        written = list_dirs(spark, root, "of-")
        self.buckets = int(written[0].removeprefix("of-")) if written else buckets
        self.root = f"{root}/of-{self.buckets}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(KEY), F.lit(self.buckets)).cast("int")

    def folders(self, below: int | None = None) -> dict[int, str]:
        """The newest copy of each bucket, from micro-batches under ``below``."""
        newest: dict[int, str] = {}
        for batch_id, folder in sorted(batch_folders(self.spark, self.root).items(), reverse=True):
            if below is None or batch_id < below:
                for name in list_dirs(self.spark, folder, "bucket="):
                    newest.setdefault(int(name.removeprefix("bucket=")), f"{folder}/{name}")
            if len(newest) == self.buckets:
                break
        return newest

    def _read(self, folders: list[str]) -> DataFrame:
        empty = accumulate_changes(self.spark.createDataFrame([], CHANGE_SCHEMA))
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def read(self) -> DataFrame:
        """One accumulator per key ever seen."""
        return self._read(list(self.folders().values()))

    def merge(self, changes: DataFrame, batch_id: int) -> list[str]:
        """Merge the change rows of a micro-batch, unless that has been done.
        Returns the folders that were read for it."""
        if batch_id in batch_folders(self.spark, self.root):
            return []
        touched = {r[0] for r in changes.select(self._bucket()).distinct().collect()}
        before = [folder for bucket, folder in self.folders(below=batch_id).items() if bucket in touched]
        merged = merge_accumulators(self._read(before).unionByName(accumulate_changes(changes)))
        bucketed = merged.withColumn("bucket", self._bucket()).repartition("bucket")
        bucketed.write.partitionBy("bucket").parquet(new_batch_folder(self.root, batch_id))
        return before
