"""The order-table batch job and its core tables.

Lineage of the derived tables::

    order_events ─► standardize_orders ─┬─► quarantine_orders
                                        ├─► final_orders
                                        └─► order_change_log ─► latest_order_state ─► daily_sales
    order_events + standardize_orders   ─► schema_audit
    all of the above                    ─► quality_summary, expectation_log

The ``build_*`` functions are lazy DataFrame definitions over a raw
DataFrame. :class:`OrderTablesJob` stores every table in a
:class:`~orderflow.sources.store.TableStore` and reads each stored table back
for the next step, so each table is computed once. The functions taking
``(spark, base_dir)`` are the published queries: ``base_dir`` is the folder
holding the input tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import KEY, latest_state, merge_into_state, state_history
from orderflow.operators.audit import quality_summary as summarize_quality
from orderflow.operators.audit import schema_audit as audit_schema
from orderflow.operators.changes import CHANGE_LOG_EXPECTATIONS, order_line_key, to_changes
from orderflow.operators.dedup import DELIVERY_ORDER, EVENT_IDENTITY, newest_per_identity
from orderflow.operators.expectations import (
    Expectation,
    ExpectationFailed,
    apply_drop_rules,
    check_fail_rules,
    count_violations,
    expectations,
    log_counts,
    violation_columns,
    violation_report,
)
from orderflow.operators.sales import (
    DAILY_SALES_INPUT_EXPECTATIONS,
    DAILY_SALES_OUTPUT_EXPECTATIONS,
    SALES_INPUT_COLUMNS,
    daily_sales_measures,
)
from orderflow.operators.standardize import standardize
from orderflow.operators.validate import REJECTION_REASONS, quarantine, valid_rows, with_rejection_reason
from orderflow.session import new_work_dir, use_utc
from orderflow.sources.batches import batch_folders, read_batches, rows_not_in, write_batch
from orderflow.sources.store import TableStore, list_committed_dirs
from orderflow.sources.tables import CHANGE_SCHEMA, read_order_events, read_stored_state

# Rules declared on the deduplicated table (warn only).
FINAL_EXPECTATIONS = {
    "order_date_present": "order_date IS NOT NULL",
    "unit_price_non_negative": "unit_price >= 0",
    "quantity_non_zero": "quantity <> 0",
}

# Tables whose row count is fixed by construction (33, 7 and 9 rows).
BOUNDED_TABLES = {"schema_audit", "quality_summary", "expectation_log"}

CLUSTER_BY = {
    "final_orders": ["customer_id", "order_date"],
    "order_change_log": ["customer_id", "order_date"],
    "latest_order_state": ["customer_id", "order_date"],
    "order_line_history": ["customer_id", "order_date"],
    "daily_sales": ["order_date", "country"],
    "schema_audit": ["source_layer", "column_name"],
    "quality_summary": ["metric_group", "metric_name"],
    "expectation_log": ["dataset", "rule_name"],
}
# The tables are clustered by customer first.
CUSTOMER = ["customer_id"]


def final_rules() -> list[Expectation]:
    return expectations(FINAL_EXPECTATIONS)


def change_log_rules() -> list[Expectation]:
    return expectations(CHANGE_LOG_EXPECTATIONS)


def sales_input_rules() -> list[Expectation]:
    return expectations(DAILY_SALES_INPUT_EXPECTATIONS)


def sales_output_rules() -> list[Expectation]:
    return expectations(DAILY_SALES_OUTPUT_EXPECTATIONS)


# Lazy definitions over a raw DataFrame -------------------------------------


def build_final(clean: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    return newest_per_identity(valid_rows(clean), near=near)


def final_rule_inputs(clean: DataFrame) -> DataFrame:
    """The deduplicated events with only the columns that their rules need."""
    return newest_per_identity(valid_rows(clean).select(*EVENT_IDENTITY, *DELIVERY_ORDER, "order_date"))


def build_changes(clean: DataFrame) -> DataFrame:
    return to_changes(valid_rows(clean))


def build_daily_sales(latest: DataFrame) -> DataFrame:
    return daily_sales_measures(apply_drop_rules(latest, sales_input_rules()))


def rejection_counts(clean: DataFrame) -> DataFrame:
    """Seven rows, one per reason, with the share of all standardized rows.

    One aggregation pass: every reason is a conditional count, so reasons
    without rows still appear with 0."""
    reason = F.col("rejection_reason")
    counts = with_rejection_reason(clean).agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(reason == F.lit(r)).alias(r) for r in REJECTION_REASONS],
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("rejection_reason"),
                        F.col(r).alias("rejected_rows"),
                        F.when(F.col("_all") > 0, F.col(r) / F.col("_all")).alias("share_of_rows"),
                    )
                    for r in REJECTION_REASONS
                ]
            )
        ).alias("r")
    ).select("r.*")


def expectation_log_rows(changes: DataFrame, final: DataFrame, latest: DataFrame) -> DataFrame:
    """Nine rows: every declared expectation with its action, checked rows
    and violations."""
    sales = build_daily_sales(latest)
    cols = ["dataset", "rule_name", "action", "checked_rows", "violations"]
    return (
        violation_report(changes, change_log_rules(), "order_change_log").select(cols)
        .unionByName(violation_report(final, final_rules(), "final_orders").select(cols))
        .unionByName(violation_report(latest, sales_input_rules(), "daily_sales").select(cols))
        .unionByName(violation_report(sales, sales_output_rules(), "daily_sales").select(cols))
    )


# The stored job --------------------------------------------------------------


class OrderTablesJob:
    """Rebuild and store every derived order table from raw events.

    Each table is written as a new version of its stored table and read back
    for the following steps. Expectation counts are gathered per dataset
    and stored in ``expectation_log``. If ``order_date_present`` fails on the
    rows daily sales reads, :class:`ExpectationFailed` is raised before the
    sales table is written, so the published sales stay as they were.
    """

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store
        self.expectation_counts: list[tuple[str, str, str, int, int]] = []
        self.last_counts: dict[str, int] = {}

    def _publish(
        self, name: str, df: DataFrame, dataset: str | None = None, rules: list[Expectation] | None = None, in_ranges: bool = False
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name``, counting ``rules`` on the
        written rows in the same pass, and read it back."""
        counts = self.store.write(
            name, df, CLUSTER_BY.get(name), violation_columns(rules) if rules else None, name in BOUNDED_TABLES, in_ranges
        )
        if rules:
            self._log(dataset or name, rules, counts)
        return self.store.read(name)

    def _log(self, dataset: str, rules: list[Expectation], counts: dict[str, int]) -> dict[str, int]:
        log_counts(dataset, counts, rules)
        for r in rules:
            self.expectation_counts.append((dataset, r.name, r.action, counts["checked_rows"], counts[r.name]))
        self.last_counts = counts
        return counts

    def standardized(self, raw: DataFrame) -> DataFrame:
        return self._publish("standardize_orders", standardize(raw))

    def rejected(self, clean: DataFrame) -> DataFrame:
        return self._publish("quarantine_orders", quarantine(clean))

    def final(self, clean: DataFrame) -> DataFrame:
        return self._publish("final_orders", build_final(clean, CUSTOMER), "final_orders", final_rules(), in_ranges=True)

    def changes(self, clean: DataFrame) -> DataFrame:
        return self._publish("order_change_log", build_changes(clean), "order_change_log", change_log_rules())

    def latest(self, changes: DataFrame) -> DataFrame:
        """Store the latest state that follows from a whole change log."""
        # The key of an order line is made of its customer, among others.
        return self.live_rows(latest_state(changes, near=CUSTOMER), in_ranges=True)

    def live_rows(self, latest: DataFrame, in_ranges: bool = False) -> DataFrame:
        """Store the latest state; the rules daily sales checks on its input
        rows are counted while writing it."""
        return self._publish("latest_order_state", latest, "daily_sales", sales_input_rules(), in_ranges)

    def history(self, changes: DataFrame) -> DataFrame:
        return self._publish("order_line_history", state_history(changes))

    def daily_sales(self, latest: DataFrame, input_counts: dict[str, int] | None = None, days: list[date] | None = None) -> DataFrame:
        """Check the input rules (counted now unless given), stop before
        writing on a failed ``fail`` rule, then store sales and count the
        output rule while writing.

        With ``days``, only these are computed; all others are taken over from
        the published version."""
        input_rules = sales_input_rules()
        if input_counts is None:
            input_counts = self._log("daily_sales", input_rules, count_violations(latest, input_rules))
        check_fail_rules("daily_sales", input_counts, input_rules)
        if days is None:
            sales = build_daily_sales(latest)
        else:
            touched = F.col("order_date").isin(days)
            sales = self.store.read("daily_sales").filter(~touched).unionByName(build_daily_sales(latest.filter(touched)))
        return self._publish("daily_sales", sales, "daily_sales", sales_output_rules())

    def schema_audit(self, raw: DataFrame, clean: DataFrame) -> DataFrame:
        return self._publish("schema_audit", audit_schema(raw, clean))

    def quality_summary(self, clean, rejected, final, changes, latest) -> DataFrame:
        return self._publish("quality_summary", summarize_quality(clean, rejected, final, changes, latest))

    def expectation_log(self) -> DataFrame:
        rows = self.spark.createDataFrame(
            self.expectation_counts,
            "dataset string, rule_name string, action string, checked_rows bigint, violations bigint",
        )
        return self._publish("expectation_log", rows)

    def run(self, raw: DataFrame) -> DataFrame:
        """The whole job; returns the published daily sales."""
        self.expectation_counts = []
        clean = self.standardized(raw)
        rejected = self.rejected(clean)
        final = self.final(clean)
        changes = self.changes(clean)
        latest = self.latest(changes)
        latest_counts = self.last_counts
        self.schema_audit(raw, clean)
        self.quality_summary(clean, rejected, final, changes, latest)
        try:
            sales = self.daily_sales(latest, latest_counts)
        finally:
            self.expectation_log()
        return sales


def _job(spark: SparkSession, store: TableStore | None) -> OrderTablesJob:
    use_utc(spark)
    return OrderTablesJob(spark, store or TableStore(spark, new_work_dir(spark, "order_tables")))


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_order_events(spark, base_dir)


# Published queries -----------------------------------------------------------


def refresh_all_tables(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the whole batch job over ``order_events`` and return daily sales."""
    return _job(spark, store).run(_raw(spark, base_dir))


def standardize_orders(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the 19 standardized columns of every raw event."""
    return _job(spark, store).standardized(_raw(spark, base_dir))


def quarantine_orders(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return invalid events with their first failed rule."""
    return _job(spark, store).rejected(standardize(_raw(spark, base_dir)))


def rejection_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows per reason, all seven reasons listed."""
    return rejection_counts(standardize(_raw(spark, base_dir)))


def final_orders(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the newest delivery of every valid event."""
    return _job(spark, store).final(standardize(_raw(spark, base_dir)))


def append_changes(changes: DataFrame, tables_dir: str) -> DataFrame:
    """Add the change rows that the log under ``tables_dir`` lacks as a part of
    its own, clustered like the others, and return the whole log.

    Copies count: afterwards the log holds each row at least as often as
    ``changes`` does. So a repeated increment adds nothing. Streams and the recovery of
    quarantined events add to the same log."""
    spark, name, job, rules = changes.sparkSession, "order_change_log", "append", change_log_rules()
    root = f"{tables_dir}/{name}"
    stored = read_batches(spark, root, CHANGE_SCHEMA)
    new = rows_not_in(changes, stored) if list_committed_dirs(spark, root) else changes
    added = write_batch(new, root, len(batch_folders(spark, root, job)), CLUSTER_BY[name], job)
    log_counts(name, count_violations(added, rules), rules)
    return read_batches(spark, root, CHANGE_SCHEMA)


def order_change_log(spark: SparkSession, base_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Bring the stored change log up to date with all valid events and return it."""
    return append_changes(build_changes(standardize(_raw(spark, base_dir))), tables_dir or new_work_dir(spark, "order_tables"))


def latest_order_state(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return one current row per live order line."""
    return _job(spark, store).latest(build_changes(standardize(_raw(spark, base_dir))))


def order_line_history(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return every version of each order line and when it was valid."""
    return _job(spark, store).history(build_changes(standardize(_raw(spark, base_dir))))


def daily_sales(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return daily sales under their three expectations."""
    changes = build_changes(standardize(_raw(spark, base_dir)))
    # Checking and publishing both read the rows.
    work = TableStore(spark, new_work_dir(spark, "sales_input"))
    work.write("latest", latest_state(changes, keep=SALES_INPUT_COLUMNS))
    return _job(spark, store).daily_sales(work.read("latest"))


def schema_audit(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the 33-row layer audit."""
    raw = _raw(spark, base_dir)
    return _job(spark, store).schema_audit(raw, standardize(raw))


def quality_summary(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the seven quality counters."""
    clean = standardize(_raw(spark, base_dir))
    changes = build_changes(clean)
    return _job(spark, store).quality_summary(
        clean, quarantine(clean), build_final(clean), changes, latest_state(changes)
    )


def expectation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared expectation with its action, checked rows and violations."""
    clean = standardize(_raw(spark, base_dir))
    changes = build_changes(clean)
    return expectation_log_rows(changes, final_rule_inputs(clean), latest_state(changes, keep=SALES_INPUT_COLUMNS))


__all__ = [
    "ExpectationFailed",
    "OrderTablesJob",
    "append_changes",
    "build_changes",
    "build_daily_sales",
    "build_final",
    "daily_sales",
    "expectation_log",
    "final_orders",
    "latest_order_state",
    "merge_changes_into_state",
    "merge_into_state_table",
    "order_change_log",
    "order_line_history",
    "quality_summary",
    "quarantine_orders",
    "refresh_all_tables",
    "rejection_counts",
    "rejection_reason_counts",
    "schema_audit",
    "standardize_orders",
]


def merge_near_customers(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, bool]:
    """The stored state merged with new changes, and whether its rows come in
    ranges of customers, so that storing them needs no second shuffle.

    They do unless a stored key was made of another customer than its row has."""
    in_ranges = stored.filter(~F.col(KEY).eqNullSafe(order_line_key())).isEmpty()
    return merge_into_state(stored, changes, CUSTOMER if in_ranges else ()), in_ranges


def merge_changes_into_state(store: TableStore, name: str, changes: DataFrame) -> DataFrame:
    """Merge change-log rows into the stored latest-state table ``name``:
    the merged state is written as the table's new version and returned."""
    merged, in_ranges = merge_near_customers(store.read(name), changes)
    store.write(name, merged, CLUSTER_BY["latest_order_state"], in_ranges=in_ranges)
    return store.read(name)


def merge_into_state_table(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the change log of ``order_events`` into the stored state table.

    The stored state is first published unchanged as the target's current
    version, then merged with the new events."""
    job = _job(spark, store)
    job.store.write("order_lines_state", read_stored_state(spark, base_dir), CLUSTER_BY["latest_order_state"])
    changes = build_changes(standardize(read_order_events(spark, base_dir)))
    return merge_changes_into_state(job.store, "order_lines_state", changes)
