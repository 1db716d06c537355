"""Returns find the purchase that a search through all purchases finds."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from helpers import canonical, raw_df, raw_row, ts
from orderflow.operators.apply_changes import latest_state
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import build_changes, build_final
from orderflow.plans.reports import match_returns_to_purchases, returns_with_purchases
from orderflow.sources.tables import read_order_events


def expected_rows(final, latest):
    groups = defaultdict(list)
    for r in final:
        if r.invoice_no.startswith("C") and r.quantity < 0 and r.order_status not in ("cancelled", "canceled", "deleted"):
            groups[r.invoice_no, r.stock_code, r.customer_id, r.invoice_timestamp].append(r)
    bought = defaultdict(list)
    for r in latest:
        bought[r.stock_code, r.customer_id].append(r)
    out = []
    for (invoice, stock, customer, at), rows in groups.items():
        amounts = [Decimal(repr(r.line_amount)) for r in rows if r.line_amount is not None and not math.isnan(r.line_amount)]
        amount = float(-sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)) if amounts else None
        earlier = [p for p in bought[stock, customer] if customer is not None and p.invoice_timestamp <= at]
        last = max(earlier, key=lambda p: (p.invoice_timestamp, p.invoice_no), default=None)
        found = (last.invoice_no, last.order_date, (at.date() - last.order_date).days) if last else (None, None, None)
        out.append((invoice, stock, customer, at, -sum(r.quantity for r in rows), amount, *found))
    return sorted(out, key=repr)


def check(raw):
    clean = standardize(raw)
    final, latest = build_final(clean), latest_state(build_changes(clean))
    found = sorted(map(tuple, returns_with_purchases(final, latest).collect()), key=repr)
    assert found == expected_rows(final.collect(), latest.collect())
    return found


def test_returns_on_the_stored_events(spark, small):
    assert any(r[6] for r in check(read_order_events(spark, small)))


def test_ties_missing_customers_and_later_purchases(spark):
    back = {"InvoiceNo": "C9", "Quantity": -2, "InvoiceDate": "5/13/2026 10:00", "ingest_ts": ts("2026-05-14 00:00:00")}
    found = check(
        raw_df(
            spark,
            raw_row(InvoiceNo="10", InvoiceDate="5/13/2026 10:00"),
            raw_row(InvoiceNo="9", InvoiceDate="5/13/2026 10:00"),
            raw_row(InvoiceNo="11", InvoiceDate="5/13/2026 10:01"),
            raw_row(InvoiceNo="12", CustomerID=None),
            raw_row(**back),
            raw_row(**back | {"CustomerID": None}),
            raw_row(**back | {"InvoiceNo": "C8", "order_status": "Cancelled"}),
        )
    )
    assert [(r[2], r[4], r[6], r[8]) for r in found] == [(101, 2, "9", 0), (None, 2, None, None)]


def test_only_returns_are_deduplicated(spark, small):
    clean = standardize(read_order_events(spark, small))
    found = match_returns_to_purchases(spark, small)
    assert canonical(found) == canonical(returns_with_purchases(build_final(clean), latest_state(build_changes(clean))))
    assert "StringStartsWith(InvoiceNo,C)" in found._jdf.queryExecution().executedPlan().toString()
