"""The approximate reports stay within their error bounds of exact answers."""

import os

from pyspark.sql import functions as F

from orderflow.operators.apply_changes import latest_state
from orderflow.operators.sales import with_country
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import build_changes
from orderflow.plans.reports import approx_daily_counts_report, approx_quantiles_report, frequent_stock_codes_report
from orderflow.sources.tables import read_order_events


def _latest(spark, data_dir):
    return latest_state(build_changes(standardize(read_order_events(spark, os.path.join(data_dir, "sf0.01")))))


def test_distinct_estimates_within_bounds(spark, data_dir):
    latest = _latest(spark, data_dir)
    exact = with_country(latest).groupBy("order_date", "country").agg(
        F.count_distinct("invoice_no").alias("o"), F.count_distinct("customer_id").alias("c")
    )
    joined = approx_daily_counts_report(latest).join(exact, ["order_date", "country"]).collect()
    assert joined
    for est, true in (("approx_orders_count", "o"), ("approx_customers_count", "c")):
        errors = [abs(r[est] - r[true]) for r in joined]
        within = sum(e <= max(2, 0.05 * r[true]) for e, r in zip(errors, joined))
        assert within >= 0.99 * len(joined)
        assert all(e <= 0.10 * r[true] + 2 for e, r in zip(errors, joined))


def test_quantile_estimates_have_bounded_rank_error(spark, data_dir):
    latest = _latest(spark, data_dir)
    values = {}
    for r in with_country(latest).filter(~F.isnan("line_amount")).select("country", "line_amount").collect():
        values.setdefault(r.country, []).append(r.line_amount)
    for r in approx_quantiles_report(latest).collect():
        xs = values[r.country]
        n = len(xs)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * n


def test_frequent_codes_cover_every_heavy_code(spark, data_dir):
    latest = _latest(spark, data_dir)
    n = latest.count()
    counts = {r.stock_code: r["count"] for r in latest.groupBy("stock_code").count().collect()}
    listed = {r.stock_code: r for r in frequent_stock_codes_report(latest).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in listed
        if c < 0.005 * n:
            assert code not in listed
    for code, r in listed.items():
        assert abs(r.lines_estimate - counts[code]) <= 0.001 * n
        assert abs(r.share_estimate - r.lines_estimate / n) < 1e-12
