"""Publishing guards and change feeds.

* expectation reports, drops and the fail gate on the standardized table;
* change feeds of daily sales and of the latest state between a snapshot
  built from events delivered before a cut-off and one built from all events;
* the incremental refresh of stored state and sales, with the changes between
  the two newest stored versions of daily sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import KEY, latest_state, states_without
from orderflow.operators.change_feed import row_changes, snapshot_diff
from orderflow.operators.expectations import (
    Expectation,
    ExpectationFailed,
    check_fail_rules,
    count_violations,
    expectations,
    log,
    log_counts,
    violation_report,
)
from orderflow.operators.sales import SALES_COLUMNS, SALES_INPUT_COLUMNS, SALES_KEY, daily_sales
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import CLUSTER_BY, OrderTablesJob, build_changes, merge_near_customers
from orderflow.session import new_work_dir, use_utc
from orderflow.sources.store import TableStore
from orderflow.sources.tables import CHANGE_COLUMNS, read_order_events, read_stored_state

# Expectations checked on the standardized table.
CLEAN_EXPECTATIONS = {
    "order_date_present": "order_date IS NOT NULL",
    "unit_price_non_negative": "unit_price >= 0",
    "quantity_non_zero": "quantity <> 0",
    "country_present": "country IS NOT NULL AND trim(country) <> ''",
}
COUNTRY_PRESENT = Expectation("country_present", CLEAN_EXPECTATIONS["country_present"], "drop")
ORDER_DATE_PRESENT = Expectation("order_date_present", CLEAN_EXPECTATIONS["order_date_present"], "fail")

# Events delivered before this instant make up the earlier snapshot.
FEED_CUTOFF = "2026-07-01 00:00:00"
# The stored order state was taken at this instant; later changes are new to it.
STATE_STORED_AT = "2026-06-25 00:00:00"


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return standardize(read_order_events(spark, base_dir))


def _sales(events: DataFrame) -> DataFrame:
    return daily_sales(latest_state(build_changes(standardize(events)), keep=SALES_INPUT_COLUMNS))


def _before_cutoff(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("ingest_ts") < F.to_timestamp(F.lit(FEED_CUTOFF)))


def drop_with_report(df: DataFrame, rule: Expectation, name: str | None = None) -> tuple[DataFrame, Observation]:
    """Keep rows meeting ``rule``; the returned observation reports the
    input rows and the dropped rows once the result has been computed."""
    observation = Observation(name or f"drop_{rule.name}")
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~rule.met()).alias("dropped_rows"),
    )
    return observed.filter(rule.met()), observation


def write_guarded(store: TableStore, name: str, df: DataFrame, rules: list[Expectation], dataset: str) -> dict[str, int]:
    """Count all rules in one pass and write ``df`` only if no ``fail`` rule
    has violations; otherwise raise and leave the stored table as it was."""
    counts = count_violations(df, rules)
    log_counts(dataset, counts, rules)
    check_fail_rules(dataset, counts, rules)
    store.write(name, df)
    return counts


def try_guarded_write(store: TableStore, name: str, df: DataFrame, rule: Expectation) -> int:
    """Replace the stored table ``name`` by ``df`` if every row meets ``rule``.

    Otherwise the table keeps its contents and the error is logged. Returns
    the number of violations, so that one failed write doesn't end a job."""
    try:
        return write_guarded(store, name, df, [rule], name)[rule.name]
    except ExpectationFailed as failure:
        log.error("%s; the stored table keeps its contents", failure)
        return failure.violations


def expect_report_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of four expectations on the standardized table; rows kept."""
    return violation_report(_clean(spark, base_dir), expectations(CLEAN_EXPECTATIONS)).select(
        "rule_name", "violations", "checked_rows"
    )


def expect_drop_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized rows that have a country; the number of dropped rows is
    counted in one pass and logged before the kept rows are returned."""
    clean = _clean(spark, base_dir)
    log_counts("standardize_orders", count_violations(clean, [COUNTRY_PRESENT]), [COUNTRY_PRESENT])
    return clean.filter(COUNTRY_PRESENT.met())


def expect_fail_gate(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Guard the writes of the standardized rows and of daily sales with
    ``order_date_present``; one row per write says how it went.

    A table that the store lacks is first published as it stood at the
    cut-off, from the rows that have an order date."""
    use_utc(spark)
    raw = read_order_events(spark, base_dir)
    store = store or TableStore(spark, new_work_dir(spark, "fail_gate"))
    work = TableStore(spark, new_work_dir(spark, "fail_gate_sales"))

    def computed_sales(events: DataFrame) -> DataFrame:
        # Checking and publishing both read the rows.
        work.write("daily_sales", _sales(events))
        return work.read("daily_sales")

    tables = {"standardize_orders": standardize, "daily_sales": computed_sales}
    rows = []
    for name, build in tables.items():
        if not store.exists(name):
            store.write(name, build(_before_cutoff(raw)).filter(ORDER_DATE_PRESENT.met()))
        violations = try_guarded_write(store, name, build(raw), ORDER_DATE_PRESENT)
        rows.append((name, ORDER_DATE_PRESENT.name, violations, violations > 0))
    return spark.createDataFrame(rows, "dataset string, rule_name string, violations long, failed boolean")


def _after_cutoff() -> Column:
    return ~F.coalesce(F.col("ingest_ts") < F.to_timestamp(F.lit(FEED_CUTOFF)), F.lit(False))


def sales_feed(changes: DataFrame, later: Column) -> DataFrame:
    """Row changes of daily sales when the ``later`` rows join the other
    changes. Both snapshots come from one fold and one aggregation."""
    states = states_without(changes, later, keep=SALES_INPUT_COLUMNS)
    snapshots = F.array(F.struct(F.lit("o").alias("snapshot"), F.col("without").alias("line")), F.struct(F.lit("n").alias("snapshot"), F.col("whole").alias("line")))
    lines = states.select(F.explode(snapshots).alias("s")).filter("s.line is not null").select("s.snapshot", "s.line.*")
    sales = daily_sales(lines, within=["snapshot"])
    sides = [F.max(F.when(F.col("snapshot") == side, F.struct(*SALES_COLUMNS))).alias(side) for side in ("o", "n")]
    # Grouped by other names, as both sides hold the key.
    pairs = sales.groupBy(*[F.col(c).alias(f"_{c}") for c in SALES_KEY]).agg(*sides)
    return row_changes(pairs, SALES_COLUMNS, SALES_KEY, F.col("o").isNotNull(), F.col("n").isNotNull())


def state_feed(changes: DataFrame, later: Column) -> DataFrame:
    """Row changes of the latest state when the ``later`` rows join the other
    changes."""
    pairs = states_without(changes, later).filter("touched").select(F.col("without").alias("o"), F.col("whole").alias("n"))
    return row_changes(pairs, CHANGE_COLUMNS, [KEY], F.col("o").isNotNull(), F.col("n").isNotNull())


def sales_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row changes of daily sales between the pre-cut-off snapshot and now."""
    return sales_feed(build_changes(_clean(spark, base_dir)), _after_cutoff())


def latest_state_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row changes of the latest order state between the cut-off and now."""
    return state_feed(build_changes(_clean(spark, base_dir)), _after_cutoff())


def touched_days(job: OrderTablesJob, changes: DataFrame) -> list[date]:
    """The order dates on which ``changes`` can alter sales: those of the
    changes and those under which the stored state has their lines now.

    The dates are stored before the state changes. Dates of a run that then
    failed to publish its sales are still open, and are returned too."""
    store, name = job.store, "sales_days_to_refresh"
    moved = store.read("latest_order_state").join(changes.select(KEY), KEY, "left_semi")
    days = changes.select("order_date").unionByName(moved.select("order_date")).filter("order_date is not null")
    if store.exists(name) and store.versions(name)[-1] > store.versions("daily_sales")[-1]:
        days = days.unionByName(store.read(name))
    store.write(name, days.distinct(), ["order_date"], bounded=True)
    return [r[0] for r in store.read(name).collect()]


def refresh_sales(job: OrderTablesJob, changes: DataFrame) -> DataFrame:
    """Merge new changes into the stored latest state, publish daily sales from
    it as a new version and return the row changes from the version before.

    Only the days that the changes touch are computed and compared. Merging
    the same changes again alters nothing and gives no rows. If the merged
    state fails a ``fail`` rule of daily sales, the published sales stay."""
    days = touched_days(job, changes)
    latest = job.live_rows(*merge_near_customers(job.store.read("latest_order_state"), changes))
    job.daily_sales(latest, job.last_counts, days)
    before, after = (job.store.read("daily_sales", back).filter(F.col("order_date").isin(days)) for back in (1, 0))
    return snapshot_diff(before, after, SALES_KEY)


def incremental_sales_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Changes of daily sales when the events that came after the stored order
    state are merged into it.

    A store without tables first gets the stored state and its daily sales."""
    use_utc(spark)
    job = OrderTablesJob(spark, store or TableStore(spark, new_work_dir(spark, "sales_refresh")))
    if not job.store.exists("latest_order_state"):
        job.store.write("latest_order_state", read_stored_state(spark, base_dir), CLUSTER_BY["latest_order_state"])
    if not job.store.exists("daily_sales"):
        job.daily_sales(job.store.read("latest_order_state"))
    changes = build_changes(_clean(spark, base_dir))
    return refresh_sales(job, changes.filter(F.col("cdc_sequence_ts") >= F.to_timestamp(F.lit(STATE_STORED_AT))))
