"""Physical plans of the published queries stay within the intended shape:
no cartesian products or nested-loop joins, no Python evaluation, and scans
that read only the columns they need."""

import pytest

from orderflow.plans import diagnostics, landing, orders, publishing, reports

LAZY_QUERIES = {
    "rejection_reason_counts": orders.rejection_reason_counts,
    "expectation_log": orders.expectation_log,
    "customer_sales_summary": reports.customer_sales_summary,
    "top_stock_codes": reports.top_stock_codes,
    "daily_sales_rollup": reports.daily_sales_rollup,
    "country_running_sales": reports.country_running_sales,
    "approx_top_stock_codes": reports.approx_top_stock_codes,
    "customer_cohorts": reports.customer_cohorts,
    "layer_reconciliation": diagnostics.layer_reconciliation,
    "stale_upserts": diagnostics.stale_upserts,
    "sequence_ties": diagnostics.sequence_ties,
    "rescued_field_counts": diagnostics.rescued_field_counts,
    "sales_change_feed": publishing.sales_change_feed,
    "latest_state_change_feed": publishing.latest_state_change_feed,
    "landing_file_report": landing.landing_file_report,
    "landing_rescued_values": landing.landing_rescued_values,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_plan_has_no_forbidden_operators(spark, small, name):
    text = plan_text(LAZY_QUERIES[name](spark, small))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def _read_schema(df):
    text = plan_text(df)
    line = next(line for line in text.splitlines() if "ReadSchema" in line)
    return line.split("ReadSchema:", 1)[1]


def test_scans_read_only_the_needed_columns(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        dates = _read_schema(diagnostics.unparsed_invoice_dates(spark, small))
        assert "InvoiceDate" in dates and "InvoiceNo" in dates
        assert "UnitPrice" not in dates and "Description" not in dates
        countries = _read_schema(reports.country_variants(spark, small))
        assert "Country" in countries
        assert "InvoiceNo" not in countries and "UnitPrice" not in countries
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
