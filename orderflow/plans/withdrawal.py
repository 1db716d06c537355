"""Take faulty deliveries back out of the stored order tables.

Afterwards all tables stand where they would without these deliveries: lines
known only from them vanish, lines they cancelled come back, and values they
overwrote return. Only order lines with withdrawn events are computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import KEY, states_without
from orderflow.operators.change_feed import row_changes
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import CLUSTER_BY, OrderTablesJob
from orderflow.session import new_work_dir, use_utc
from orderflow.sources.store import TableStore
from orderflow.sources.tables import CHANGE_COLUMNS, read_order_events

# Deliveries of this time were faulty: from the first instant to before the second.
FAULTY_DELIVERIES = ("2026-03-01 00:00:00", "2026-04-01 00:00:00")


def delivered_between(start: str, end: str) -> Column:
    """Whether a row was delivered in this time; false if that is unknown."""
    at = F.col("ingest_ts")
    return F.coalesce((at >= F.to_timestamp(F.lit(start))) & (at < F.to_timestamp(F.lit(end))), F.lit(False))


def withdrawal_feed(log: DataFrame, faulty: Column) -> DataFrame:
    """Row changes of the latest state when the ``faulty`` rows leave the log."""
    pairs = states_without(log, faulty).filter("touched").select(F.col("whole").alias("o"), F.col("without").alias("n"))
    return row_changes(pairs, CHANGE_COLUMNS, [KEY], F.col("o").isNotNull(), F.col("n").isNotNull())


def withdraw(job: OrderTablesJob, faulty: Column) -> DataFrame:
    """Remove the ``faulty`` rows from all stored tables and return the row
    changes of the latest state.

    The change log is replaced last. Until then a run that failed can be
    repeated with the same result; after that a repeated run changes nothing."""
    store = job.store
    work = TableStore(job.spark, new_work_dir(job.spark, "withdrawal"))
    work.write("feed", withdrawal_feed(store.read("order_change_log"), faulty))
    feed = work.read("feed")
    days = [r[0] for r in feed.select("order_date").distinct().collect()]
    if days:
        latest = store.read("latest_order_state")
        new = feed.filter(F.col("change_type").isin("insert", "update_postimage")).select(latest.columns)
        job.live_rows(latest.join(feed.select(KEY), KEY, "left_anti").unionByName(new))
        job.daily_sales(store.read("latest_order_state"), job.last_counts, days)
    for name in ("order_events", "quarantine_orders", "order_change_log"):
        rows = store.read(name)
        if not rows.filter(faulty).isEmpty():
            store.write(name, rows.filter(~faulty), CLUSTER_BY.get(name))
    return feed


def withdraw_deliveries(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Withdraw a month of faulty deliveries; the order lines this changed.

    A store without tables first gets those of ``order_events``."""
    use_utc(spark)
    job = OrderTablesJob(spark, store or TableStore(spark, new_work_dir(spark, "order_tables")))
    if not job.store.exists("daily_sales"):
        job.store.write("order_events", read_order_events(spark, base_dir))
        clean = standardize(job.store.read("order_events"))
        job.rejected(clean)
        latest = job.latest(job.changes(clean))
        job.daily_sales(latest, job.last_counts)
    return withdraw(job, delivered_between(*FAULTY_DELIVERIES))
