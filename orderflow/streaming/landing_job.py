"""The whole order job on a stream: from landed CSV files to daily sales.

Each micro-batch of files goes through all tables under one batch id:

* ``raw``, ``quarantine_orders`` and ``order_change_log`` grow by its rows;
* ``expectation_counts`` grows by the counts of the change log's rules;
* ``order_state`` takes in its changes, by the keys they touch.

After the last micro-batch of a run, the latest state and daily sales are
published as new versions. Whatever was committed before a failure stays as
it is when the micro-batch runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import finish_state
from orderflow.operators.changes import to_changes
from orderflow.operators.expectations import log_counts, violation_report
from orderflow.operators.standardize import standardize
from orderflow.operators.validate import quarantine, valid_rows
from orderflow.plans.orders import CLUSTER_BY, OrderTablesJob, change_log_rules
from orderflow.sources.batches import batch_folders, write_batch
from orderflow.sources.landing import CSV_GLOB, landed_rows, stream_landing_text
from orderflow.sources.store import TableStore
from orderflow.streaming.keyed_state import KeyedState


def take_in(text: DataFrame, batch_id: int, tables_dir: str) -> None:
    """Carry the lines of a micro-batch through all growing tables."""
    spark = text.sparkSession
    clean = standardize(write_batch(landed_rows(text), f"{tables_dir}/raw", batch_id))
    write_batch(quarantine(clean), f"{tables_dir}/quarantine_orders", batch_id)
    name = "order_change_log"
    changes = write_batch(to_changes(valid_rows(clean)), f"{tables_dir}/{name}", batch_id, CLUSTER_BY[name])
    counts = write_batch(violation_report(changes, change_log_rules(), name), f"{tables_dir}/expectation_counts", batch_id).collect()
    found = {r["rule_name"]: r["violations"] for r in counts} | {"checked_rows": counts[0]["checked_rows"]}
    log_counts(f"{name}, micro-batch {batch_id}", found, change_log_rules())
    KeyedState(spark, f"{tables_dir}/order_state").merge(changes, batch_id)


def run_all_tables(
    spark: SparkSession, landing_dir: str, tables_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, pattern: str = CSV_GLOB
) -> DataFrame:
    """Take in all newly landed files, publish, and return the latest state.

    The published tables are empty as long as no valid row has landed."""
    lines = stream_landing_text(spark, landing_dir, max_files_per_trigger, pattern)
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, tables_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    job = OrderTablesJob(spark, TableStore(spark, tables_dir))
    latest = job.live_rows(finish_state(KeyedState(spark, f"{tables_dir}/order_state").read()))
    job.daily_sales(latest, job.last_counts)
    return latest


def expectation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log's rules with checked rows and violations of all batches."""
    counts = spark.read.parquet(*batch_folders(spark, f"{tables_dir}/expectation_counts").values())
    return counts.groupBy("dataset", "rule_name", "action").agg(
        F.sum("checked_rows").alias("checked_rows"), F.sum("violations").alias("violations")
    )
