"""Versions of order lines, the incremental sales refresh and reconciliation."""

import pytest
from pyspark.sql import functions as F

from helpers import canonical, raw_df, raw_row, ts
from orderflow.operators.apply_changes import latest_state, latest_state_as_of, merge_into_state, state_history
from orderflow.operators.change_feed import apply_feed
from orderflow.operators.sales import SALES_KEY, daily_sales
from orderflow.operators.standardize import standardize
from orderflow.plans.diagnostics import layer_reconciliation
from orderflow.operators.expectations import ExpectationFailed
from orderflow.plans.orders import OrderTablesJob, append_changes, build_changes
from orderflow.plans.publishing import STATE_STORED_AT, incremental_sales_refresh, refresh_sales
from orderflow.sources.store import TableStore
from orderflow.sources.tables import CHANGE_COLUMNS, read_order_events, read_stored_state


def test_history_holds_the_current_and_every_past_state(spark, small):
    changes = build_changes(standardize(read_order_events(spark, small)))
    history = state_history(changes).persist()
    assert canonical(history.filter("is_current").select(CHANGE_COLUMNS)) == canonical(latest_state(changes))
    for instant in ("2025-06-01 00:00:00", "2026-01-01 00:00:00"):
        at = F.to_timestamp(F.lit(instant))
        then = history.filter((F.col("cdc_sequence_ts") < at) & (F.col("valid_to_ts").isNull() | (F.col("valid_to_ts") >= at)))
        assert canonical(then.select(CHANGE_COLUMNS)) == canonical(latest_state_as_of(changes, instant))
    history.unpersist()


def test_versions_end_at_the_next_change_and_start_anew_after_a_delete(spark):
    def at(day, **fields):
        return raw_row(ingest_ts=ts(f"2026-05-{day} 00:00:00"), **fields)

    raw = raw_df(
        spark, at(14, promo_code="P1"), at(14, promo_code="P1"), at(15, Country=None), at(16, order_status="cancelled"), at(17)
    )
    rows = state_history(build_changes(standardize(raw))).orderBy("cdc_sequence_ts").collect()
    found = [(r.cdc_sequence_ts.day, r.valid_to_ts and r.valid_to_ts.day, r.is_current, r.promo_code, r.country) for r in rows]
    assert found == [(14, 15, False, "P1", "Serbia"), (15, 16, False, "P1", "Serbia"), (17, None, True, None, "Serbia")]


def test_refresh_gives_the_changes_between_stored_sales(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    feed = incremental_sales_refresh(spark, small, store)
    stored = read_stored_state(spark, small)
    changes = build_changes(standardize(read_order_events(spark, small)))
    new = changes.filter(F.col("cdc_sequence_ts") >= F.to_timestamp(F.lit(STATE_STORED_AT)))
    before, after = daily_sales(stored), daily_sales(merge_into_state(stored, new))
    assert feed.count() > 0
    assert canonical(apply_feed(before, feed, SALES_KEY)) == canonical(after)
    assert canonical(store.read("daily_sales", back=1)) == canonical(before)
    assert incremental_sales_refresh(spark, small, store).count() == 0


def test_tables_reconcile(spark, small):
    raw = read_order_events(spark, small)
    rows = {r.check_name: r for r in layer_reconciliation(spark, small).collect()}
    assert len(rows) == 6 and all(r.holds for r in rows.values())
    assert rows["clean_rows_split"].left_value == raw.count()
    changes = build_changes(standardize(raw))
    assert rows["latest_within_upserts"].left_value == latest_state(changes).count()
    assert rows["latest_within_upserts"].right_value == changes.filter("cdc_operation = 'UPSERT'").count()


def test_versions_carry_values_over_many_days(spark):
    days = [raw_row(ingest_ts=ts(f"2026-05-{10 + n} {hour:02}:00:00"), Country="Serbia" if n + hour == 0 else None, Quantity=100 * n + hour + 1) for n in range(5) for hour in (0, 7, 23)]
    rows = state_history(build_changes(standardize(raw_df(spark, *days, *days)))).orderBy("cdc_sequence_ts").collect()
    assert [r.quantity for r in rows] == [100 * n + hour + 1 for n in range(5) for hour in (0, 7, 23)]
    assert all(r.country == "Serbia" for r in rows)
    assert [r.valid_to_ts for r in rows] == [r.cdc_sequence_ts for r in rows[1:]] + [None]
    assert [r.is_current for r in rows] == [False] * 14 + [True]


def test_versions_of_keys_with_many_events_are_the_same(spark):
    days = [raw_row(StockCode=code, ingest_ts=ts(f"2026-05-{10 + n} 00:00:00"), Country=None if n else "Serbia") for n in range(4) for code in "AAB"]
    changes = build_changes(standardize(raw_df(spark, *days)))
    keyless = changes.filter("stock_code = 'B'").withColumn("order_line_key", F.lit(None).cast("string"))
    changes = changes.unionByName(keyless)
    expected = canonical(state_history(changes))
    assert len(expected) == 12
    assert canonical(state_history(changes, hot_events=4)) == expected
    assert canonical(state_history(changes, hot_events=0)) == expected


def test_sales_of_untouched_days_are_taken_over(spark, tmp_path):
    def line(day, **fields):
        return raw_row(InvoiceDate=f"5/{day}/2026 0:00", **fields)

    def changes(*rows):
        return build_changes(standardize(raw_df(spark, *rows)))

    store = TableStore(spark, str(tmp_path))
    job = OrderTablesJob(spark, store)
    state = latest_state(changes(line(1, StockCode="A"), line(2, StockCode="B"), line(3, StockCode="C")))
    store.write("latest_order_state", state)
    job.daily_sales(store.read("latest_order_state"))
    later = {"ingest_ts": ts("2026-06-01 00:00:00")}
    # B moves from the second day to the fourth.
    feed = refresh_sales(job, changes(line(4, StockCode="B", **later))).collect()
    assert sorted((r.change_type, r.order_date.day) for r in feed) == [("delete", 2), ("insert", 4)]
    assert canonical(store.read("daily_sales")) == canonical(daily_sales(store.read("latest_order_state")))

    # A failed refresh leaves its days open, and the next one brings them up to date.
    undated = changes(line(3, StockCode="D", **later)).withColumn("order_date", F.lit(None).cast("date"))
    with pytest.raises(ExpectationFailed):
        refresh_sales(job, undated.unionByName(changes(line(1, StockCode="E", **later))))
    last = {"ingest_ts": ts("2026-06-02 00:00:00")}
    feed = refresh_sales(job, changes(line(3, StockCode="D", order_status="cancelled", **last))).collect()
    assert {(r.change_type, r.order_date.day) for r in feed} == {("update_preimage", 1), ("update_postimage", 1)}
    assert canonical(store.read("daily_sales")) == canonical(daily_sales(store.read("latest_order_state")))


def test_the_change_log_grows_by_what_it_lacks(spark, tmp_path):
    one, two, three = (raw_row(StockCode=code) for code in "ABC")

    def log(*rows):
        return canonical(append_changes(build_changes(standardize(raw_df(spark, *rows))), str(tmp_path)))

    first = log(one, one, two)
    assert len(first) == 3
    assert log(one, one, two) == first
    assert log(two, three) == canonical(build_changes(standardize(raw_df(spark, one, one, two, three))))
