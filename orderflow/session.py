"""Session settings and shared work folders.

The jobs assume a UTC session time zone (invoice texts and ingest times are
UTC) and work with ANSI mode on. Stream checkpoints, stored tables and
lineage cuts go under the shared folder named by ``spark.checkpoint.dir``;
a folder is chosen only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"
_fallback_roots: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "orderflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes``.

    Shuffles start with about one partition per ``target_partition_bytes``
    of input (shuffled data is far smaller than the input after projection and map-side combining; adaptive execution
    coalesces small partitions and splits skewed ones). File splits are
    capped at ``target_partition_bytes`` so every task's input fits executor
    memory."""
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def use_utc(spark: SparkSession) -> None:
    """Interpret timestamps in UTC, as the order data is recorded."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` when the session sets
    it, otherwise a folder under the warehouse directory, which is then also
    registered as the checkpoint directory."""
    configured = spark.sparkContext.getConf().get(_ROOT_KEY, None) or spark.conf.get(_ROOT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _fallback_roots:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/orderflow_work"
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{root}/rdd_checkpoints")
        _fallback_roots[key] = root
    return _fallback_roots[key]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
