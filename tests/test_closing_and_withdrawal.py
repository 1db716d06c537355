"""Month-end books and the withdrawal of faulty deliveries."""

from pyspark.sql import functions as F

from helpers import canonical, raw_df, raw_row, ts
from orderflow.operators.apply_changes import KEY, latest_state, latest_state_as_of
from orderflow.operators.change_feed import apply_feed
from orderflow.operators.sales import daily_sales
from orderflow.operators.standardize import standardize
from orderflow.plans.closing import booked_changes
from orderflow.plans.orders import build_changes
from orderflow.plans.reports import monthly_country_report
from orderflow.plans.withdrawal import FAULTY_DELIVERIES, delivered_between, withdraw_deliveries, withdrawal_feed
from orderflow.sources.store import TableStore
from orderflow.sources.tables import read_order_events


def books(changes, instant):
    rows = monthly_country_report(latest_state_as_of(changes, instant)).collect()
    return {(r["month"], r["country"]): (r["order_lines_count"], r["gross_sales_amount"] or 0.0) for r in rows}


def test_adjustments_are_the_differences_between_month_ends(spark, small):
    changes = build_changes(standardize(read_order_events(spark, small)))
    booked = booked_changes(changes).persist()
    for before, after in (("2026-02-01", "2026-03-01"), ("2026-03-01", "2026-04-01")):
        old, new = books(changes, before), books(changes, after)
        expected = {}
        for entry in old.keys() | new.keys():
            lines, gross = (b - a for a, b in zip(old.get(entry, (0, 0.0)), new.get(entry, (0, 0.0))))
            if lines or abs(gross) > 0.001:
                expected[entry] = (lines, round(gross, 2))
        found = {(r[1], r[2]): (r[3], r[4]) for r in booked.filter(F.col("booked_month") == before).collect()}
        assert expected and found == expected
    booked.unpersist()


def test_late_events_are_booked_when_they_arrive(spark):
    raw = raw_df(
        spark,
        raw_row(ingest_ts=ts("2026-05-14 00:00:00")),
        raw_row(ingest_ts=ts("2026-05-15 00:00:00"), UnitPrice=12.0),
        raw_row(ingest_ts=ts("2026-06-01 00:00:00"), Country="Malta", UnitPrice=12.0),
        raw_row(ingest_ts=ts("2026-08-02 00:00:00"), order_status="cancelled"),
        raw_row(InvoiceNo="no country", ingest_ts=ts("2026-05-14 00:00:00"), Country=" "),
        raw_row(InvoiceNo="no amount", ingest_ts=ts("2026-05-14 00:00:00"), UnitPrice=0.0),
        raw_row(InvoiceNo="no amount", ingest_ts=ts("2026-07-14 00:00:00"), UnitPrice=0.0),
    )
    rows = booked_changes(build_changes(standardize(raw))).collect()
    assert sorted((r[0].month, r[1].month, *r[2:]) for r in rows) == [
        (5, 5, "Serbia", 2, 12.0),
        (6, 5, "Malta", 1, 12.0),
        (6, 5, "Serbia", -1, -12.0),
        (8, 5, "Malta", -1, -12.0),
    ]


def test_withdrawn_events_lose_their_effect(spark):
    before, faulty_time = ts("2026-02-10 00:00:00"), ts("2026-03-31 23:59:59")
    raw = raw_df(
        spark,
        raw_row(InvoiceNo="only withdrawn", ingest_ts=ts("2026-03-01 00:00:00")),
        raw_row(InvoiceNo="cancelled", ingest_ts=before),
        raw_row(InvoiceNo="cancelled", ingest_ts=faulty_time, order_status="cancelled"),
        raw_row(InvoiceNo="overwritten", ingest_ts=before, promo_code="P1"),
        raw_row(InvoiceNo="overwritten", ingest_ts=faulty_time, promo_code="P2"),
        raw_row(InvoiceNo="later", ingest_ts=ts("2026-04-01 00:00:00")),
        raw_row(InvoiceNo="unknown time"),
    )
    feed = withdrawal_feed(build_changes(standardize(raw)), delivered_between(*FAULTY_DELIVERIES))
    assert sorted(tuple(r) for r in feed.select("invoice_no", "change_type", F.coalesce("promo_code", F.lit("-"))).collect()) == [
        ("cancelled", "insert", "-"),
        ("only withdrawn", "delete", "-"),
        ("overwritten", "update_postimage", "P1"),
        ("overwritten", "update_preimage", "P2"),
    ]


def test_withdrawal_leaves_the_tables_as_without_the_deliveries(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw = read_order_events(spark, small)
    faulty = delivered_between(*FAULTY_DELIVERIES)
    feed = withdraw_deliveries(spark, small, store)
    changes = build_changes(standardize(raw))
    remaining = build_changes(standardize(raw.filter(~faulty)))
    expected = canonical(latest_state(remaining))
    assert canonical(apply_feed(latest_state(changes), feed, [KEY])) == expected
    assert canonical(store.read("latest_order_state")) == expected
    assert canonical(store.read("daily_sales")) == canonical(daily_sales(latest_state(remaining)))
    assert canonical(store.read("order_change_log")) == canonical(remaining)
    tables = ("order_events", "quarantine_orders", "order_change_log", "latest_order_state", "daily_sales")
    assert not any(store.read(name).filter(faulty).count() for name in tables[:3])
    versions = [store.versions(name) for name in tables]
    assert withdraw_deliveries(spark, small, store).count() == 0
    assert [store.versions(name) for name in tables] == versions
