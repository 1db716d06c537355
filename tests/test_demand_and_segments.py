"""Unusual order counts, expected demand and customer segments."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import pytest

from orderflow.operators.apply_changes import latest_state_as_of
from orderflow.operators.standardize import standardize
from orderflow.plans.demand import FORECAST_FROM, product_demand, unusual_order_counts
from orderflow.plans.orders import build_changes
from orderflow.plans.segments import FEATURES, scaled_points, segment_customers
from orderflow.sources.store import TableStore
from orderflow.sources.tables import read_order_events


def test_unusual_counts_equal_a_brute_force_search(spark):
    # Made-up counts with a missing week, a peak and a country that starts late.
    start = date(2026, 1, 1)
    counts = {("A", n): 10 + n % 7 + (n // 7) % 3 for n in range(120) if not 80 <= n < 87}
    counts |= {("B", n): 5 + n % 3 for n in range(50, 115)} | {("A", 100): 90, ("flat", 0): 4}
    sales = spark.createDataFrame([(start + timedelta(n), c, k) for (c, n), k in counts.items()], "order_date date, country string, orders_count long")
    expected = set()
    for country in ("A", "B", "flat"):
        first = min(n for c, n in counts if c == country)
        for n in range(first + 56, 120):
            earlier = [counts.get((country, n - 7 * k), 0) for k in range(1, 9)]
            usual = median(earlier)
            deviation = median(abs(e - usual) for e in earlier)
            count = counts.get((country, n), 0)
            if deviation and abs(count - usual) > 5 * deviation:
                expected.add((start + timedelta(n), country, count, usual, deviation, "low" if count < usual else "high"))
    assert {tuple(r) for r in unusual_order_counts(sales).collect()} == expected
    assert {r[5] for r in expected} == {"low", "high"}


def test_demand_is_the_level_that_past_weeks_stayed_within(spark, small):
    known = latest_state_as_of(build_changes(standardize(read_order_events(spark, small))), f"{FORECAST_FROM} 00:00:00")
    monday = date.fromisoformat(FORECAST_FROM)
    weeks = defaultdict(lambda: [0] * 52)
    for code, day, quantity in known.select("stock_code", "order_date", "quantity").collect():
        back = (monday - day).days
        if 0 < back <= 364:
            weeks[code][(back - 1) // 7] += quantity
    expected = {
        (code, monday + timedelta(7 * n), *[float(min(u for u in units if 100 * sum(v <= u for v in units) >= q * 52)) for q in (50, 90)])
        for code, units in weeks.items()
        for n in range(4)
    }
    assert {tuple(r) for r in product_demand(known).collect()} == expected


def summary(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, last_invoice_ts timestamp, orders_count long, gross_sales_amount double")


def test_segments_follow_the_nearest_centre(spark, tmp_path):
    # Made-up customers around five buying habits, and copies of some.
    habits = [(1, 40, 9000.0), (5, 12, 2000.0), (60, 5, 400.0), (200, 2, 90.0), (500, 1, 8.0)]
    rows = [
        (100 * h + n, datetime(2026, 12, 31) - timedelta(days + n // 2 % 9), orders + n % 2, gross * (1 + n // 2 % 9 / 40))
        for h, (days, orders, gross) in enumerate(habits)
        for n in range(60)
    ]
    found = segment_customers(summary(spark, rows), TableStore(spark, str(tmp_path)))
    by_id = {r["customer_id"]: r for r in found.collect()}
    assert len(by_id) == len(rows)
    assert all(by_id[100 * h + n]["segment"] == h + 1 for h in range(5) for n in range(60))
    for feature in FEATURES:
        points = [r for r in scaled_points(found).select(feature, "customers").collect()]
        values = [v for v, n in points for _ in range(n)]
        assert fmean(values) == pytest.approx(0, abs=1e-9) and fmean(v * v for v in values) == pytest.approx(1)


def test_few_different_customers_are_segments_of_their_own(spark, tmp_path):
    day = datetime(2026, 12, 31)
    rows = [(1, day, 3, 50.0), (2, day, 3, 50.0), (3, day, 3, None), (4, day, 3, 70.0)]
    found = segment_customers(summary(spark, rows), TableStore(spark, f"{tmp_path}/few"))
    assert {r["customer_id"]: r["segment"] for r in found.collect()} == {4: 1, 1: 2, 2: 2, 3: 3}
    assert segment_customers(summary(spark, rows[:0]), TableStore(spark, f"{tmp_path}/none")).count() == 0
    assert [r["segment"] for r in segment_customers(summary(spark, rows[:1]), TableStore(spark, f"{tmp_path}/one")).collect()] == [1]
