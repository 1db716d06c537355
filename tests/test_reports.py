"""Sales reports against plain-Python recomputation from the latest state."""

import math
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderflow.operators.apply_changes import latest_state
from orderflow.operators.sales import daily_sales
from orderflow.operators.standardize import standardize
from orderflow.plans import reports
from orderflow.plans.orders import build_changes
from orderflow.sources.tables import read_order_events


def money(x):
    if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
        return None
    return Decimal(repr(x)).quantize(Decimal("1e-8"), ROUND_HALF_UP)


def cents(d):
    return None if d is None else float(d.quantize(Decimal("0.01"), ROUND_HALF_UP))


def msum(values):
    vals = [money(v) for v in values]
    vals = [v for v in vals if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def has_text(s):
    return s is not None and s.strip(" ") != ""


@pytest.fixture(scope="module")
def latest(spark, small):
    return latest_state(build_changes(standardize(read_order_events(spark, small))))


@pytest.fixture(scope="module")
def rows(latest):
    return [r.asDict() for r in latest.collect()]


def by(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def test_daily_sales(latest, rows):
    got = {(r.order_date, r.country): r for r in daily_sales(latest).collect()}
    groups = by([r for r in rows if has_text(r["country"])], "order_date", "country")
    assert set(got) == set(groups)
    for key, g in groups.items():
        r = got[key]
        gross = msum(x["line_amount"] for x in g)
        prices = [money(x["unit_price"]) for x in g if money(x["unit_price"]) is not None]
        orders = len({x["invoice_no"] for x in g})
        assert r.orders_count == orders
        assert r.order_lines_count == len(g)
        assert r.customers_count == len({x["customer_id"] for x in g if x["customer_id"] is not None})
        assert r.units_sold == sum(x["quantity"] for x in g)
        assert r.gross_sales_amount == cents(gross)
        assert r.avg_unit_price == (cents(sum(prices) / len(prices)) if prices else None)
        assert r.promo_order_lines_count == sum(has_text(x["promo_code"]) for x in g)
        assert r.latest_invoice_ts == max(x["invoice_timestamp"] for x in g)
        expected_aov = None if gross is None else cents(Decimal(str(cents(gross))) / max(orders, 1))
        assert r.avg_order_value == expected_aov


def test_top_stock_codes(latest, rows):
    got = [(r.country, r.sales_rank, r.stock_code, r.gross_sales_amount, r.units_sold) for r in reports.top_stock_codes_report(latest).collect()]
    expected = []
    for (country,), g in by([r for r in rows if has_text(r["country"])], "country").items():
        per_code = by(g, "stock_code")
        ranked = sorted(
            ((cents(msum(x["line_amount"] for x in codes)), code, sum(x["quantity"] for x in codes)) for (code,), codes in per_code.items()),
            key=lambda t: (t[0] is None, -(t[0] or 0), t[1].encode()),
        )
        for i, (gross, code, units) in enumerate(ranked[:5], start=1):
            expected.append((country, i, code, gross, units))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_rollup_levels(latest, rows):
    got = {(r.level, r.order_date, r.country): r for r in reports.daily_sales_rollup_report(latest).collect()}
    with_country = [r for r in rows if has_text(r["country"])]
    levels = [("date_country", ("order_date", "country")), ("date", ("order_date",)), ("total", ())]
    expected = {}
    for level, keys in levels:
        for key, g in by(with_country, *keys).items():
            d = key[0] if keys else None
            c = key[1] if len(keys) == 2 else None
            expected[(level, d, c)] = (
                len({x["invoice_no"] for x in g}),
                len(g),
                len({x["customer_id"] for x in g if x["customer_id"] is not None}),
                sum(x["quantity"] for x in g),
                cents(msum(x["line_amount"] for x in g)),
            )
    assert set(got) == set(expected)
    for k, v in expected.items():
        r = got[k]
        assert (r.orders_count, r.order_lines_count, r.customers_count, r.units_sold, r.gross_sales_amount) == v


def test_running_sales_and_baskets(latest, rows):
    sales = daily_sales(latest)
    running = reports.country_running_report(sales).collect()
    per_country = defaultdict(list)
    for r in sales.collect():
        per_country[r.country].append(r)
    expected = {}
    for country, days in per_country.items():
        total, orders = Decimal(0), 0
        for i, r in enumerate(sorted(days, key=lambda r: r.order_date), start=1):
            if r.gross_sales_amount is not None:
                total += Decimal(str(r.gross_sales_amount))
            orders += r.orders_count
            expected[(country, r.order_date)] = (float(total), orders, i)
    assert {(r.country, r.order_date): (r.running_gross_amount, r.running_orders_count, r.day_number) for r in running} == expected

    baskets = {r.basket_lines: (r.invoices, r.gross_sales_amount) for r in reports.basket_size_report(latest).collect()}
    sizes = defaultdict(list)
    for (invoice,), g in by(rows, "invoice_no").items():
        sizes[len(g)].append(g)
    assert baskets == {
        n: (len(gs), cents(msum(x["line_amount"] for g in gs for x in g))) for n, gs in sizes.items()
    }


def test_customer_invoice_promo_and_monthly_reports(latest, rows):
    customers = {r.customer_id: r for r in reports.customer_sales_report(latest).collect()}
    groups = by([r for r in rows if r["customer_id"] is not None], "customer_id")
    assert set(customers) == {k[0] for k in groups}
    for (cid,), g in groups.items():
        r = customers[cid]
        assert r.orders_count == len({x["invoice_no"] for x in g})
        assert r.countries_count == len({x["country"] for x in g if x["country"] is not None})
        assert r.gross_sales_amount == cents(msum(x["line_amount"] for x in g))
        assert (r.first_invoice_ts, r.last_invoice_ts) == (min(x["invoice_timestamp"] for x in g), max(x["invoice_timestamp"] for x in g))

    invoices = {r.invoice_no: r for r in reports.invoice_totals_report(latest).collect()}
    for (inv,), g in by(rows, "invoice_no").items():
        r = invoices[inv]
        assert (r.order_lines_count, r.units_sold, r.order_date) == (len(g), sum(x["quantity"] for x in g), min(x["order_date"] for x in g))

    promos = {r.promo_code: r for r in reports.promo_usage_report(latest).collect()}
    assert set(promos) == {r["promo_code"] for r in rows if has_text(r["promo_code"])}

    months = {(r.month, r.country): r for r in reports.monthly_country_report(latest).collect()}
    for (m, c), g in by(
        [dict(x, month=date(x["order_date"].year, x["order_date"].month, 1)) for x in rows if has_text(x["country"])], "month", "country"
    ).items():
        r = months[(m, c)]
        assert (r.orders_count, r.customers_count) == (
            len({x["invoice_no"] for x in g}),
            len({x["customer_id"] for x in g if x["customer_id"] is not None}),
        )


def test_channel_and_cohort_reports(latest, rows):
    channels = {(r.order_date, r.event_source): r for r in reports.channel_daily_report(latest).collect()}
    groups = by(rows, "order_date", "event_source")
    assert set(channels) == set(groups)
    for key, g in groups.items():
        r = channels[key]
        assert (r.orders_count, r.order_lines_count, r.units_sold, r.gross_sales_amount) == (
            len({x["invoice_no"] for x in g}),
            len(g),
            sum(x["quantity"] for x in g),
            cents(msum(x["line_amount"] for x in g)),
        )

    def month(d):
        return date(d.year, d.month, 1)

    first = {}
    for x in rows:
        if x["customer_id"] is not None:
            m = month(x["order_date"])
            first[x["customer_id"]] = min(first.get(x["customer_id"], m), m)
    expected = defaultdict(lambda: [set(), 0, 0, []])
    per_customer_month = defaultdict(set)
    for x in rows:
        if x["customer_id"] is None:
            continue
        key = (first[x["customer_id"]], month(x["order_date"]))
        e = expected[key]
        e[0].add(x["customer_id"])
        e[2] += 1
        e[3].append(x["line_amount"])
        per_customer_month[(x["customer_id"], month(x["order_date"]))].add(x["invoice_no"])
    for (cid, m), invoices in per_customer_month.items():
        expected[(first[cid], m)][1] += len(invoices)
    got = {(r.cohort_month, r.activity_month): r for r in reports.customer_cohort_report(latest).collect()}
    assert set(got) == set(expected)
    for key, (customers, orders, lines, amounts) in expected.items():
        r = got[key]
        months = (key[1].year - key[0].year) * 12 + key[1].month - key[0].month
        assert (r.months_since_first, r.customers, r.orders_count, r.order_lines_count) == (months, len(customers), orders, lines)
        assert r.gross_sales_amount == cents(msum(amounts))
