import math

from pyspark.sql import functions as F

from helpers import raw_df, raw_row
from orderflow.operators.standardize import CLEAN_COLUMNS, standardize
from orderflow.operators.validate import quarantine, valid_rows


def test_standardize_trims_spaces_only_and_keeps_rows(spark):
    raw = raw_df(
        spark,
        raw_row(Description="  Mug \t", Country=" France ", order_status=" SHIPPED ", event_source="WEB", promo_code=" SAVE10 "),
        raw_row(),
        raw_row(),
    )
    clean = standardize(raw)
    assert clean.columns == CLEAN_COLUMNS
    rows = clean.collect()
    assert len(rows) == 3
    r = rows[0]
    assert r.product_description == "Mug \t"
    assert r.country == "France "
    assert r.order_status == "shipped" and r.event_source == "web" and r.promo_code == "SAVE10"
    assert r.invoice_no == "123" and r.invoice_date_raw == "5/13/2026 0:00"


def test_invoice_time_parsing_is_strict(spark):
    texts = {
        "5/13/2026 0:00": "2026-05-13 00:00:00",
        "05/03/2026 07:05": "2026-05-03 07:05:00",
        "12/31/2026 23:59": "2026-12-31 23:59:00",
        "5/13/26 0:00": None,
        "5/13/2026 0:00:00": None,
        "2/30/2026 0:00": None,
        " 5/13/2026 0:00": None,
        "5/13/2026 24:00": None,
        "5/13/2026 7:5": None,
        "2026-05-13 00:00": None,
        "not a date": None,
    }
    raw = raw_df(spark, *[raw_row(InvoiceDate=t) for t in texts])
    got = {r.invoice_date_raw: (str(r.invoice_timestamp) if r.invoice_timestamp else None) for r in standardize(raw).collect()}
    assert got == texts
    reasons = {r.invoice_date_raw: r.rejection_reason for r in quarantine(standardize(raw)).collect()}
    assert all(reasons[t] == "invalid_invoice_timestamp" for t, v in texts.items() if v is None)


def test_return_flag_is_three_valued_and_amount_rounds_half_away(spark):
    raw = raw_df(
        spark,
        raw_row(InvoiceNo=None, Quantity=1),
        raw_row(InvoiceNo="C9", Quantity=1),
        raw_row(InvoiceNo="c9", Quantity=-1),
        raw_row(Quantity=3, UnitPrice=0.335),
        raw_row(Quantity=1, UnitPrice=float("nan")),
    )
    rows = standardize(raw).collect()
    assert [r.is_return for r in rows[:3]] == [None, True, True]
    assert rows[3].line_amount == 1.01
    assert math.isnan(rows[4].line_amount)


def test_rule_priority_and_passing_edge_values(spark):
    raw = raw_df(
        spark,
        raw_row(_rescued_data='{"coupon":"X"}', InvoiceNo=None),
        raw_row(InvoiceNo="  "),
        raw_row(StockCode=""),
        raw_row(Description=" ? "),
        raw_row(Description="\t"),
        raw_row(Quantity=0),
        raw_row(UnitPrice=-0.01),
        raw_row(UnitPrice=float("nan")),
        raw_row(UnitPrice=0.0, Quantity=-2, CustomerID=None, Country=None, order_status=None),
    )
    reasons = [r.rejection_reason for r in standardize(raw).withColumn("i", F.monotonically_increasing_id()).transform(quarantine).orderBy("i").collect()]
    assert reasons == [
        "rescued_data_present",
        "missing_invoice_no",
        "missing_stock_code",
        "invalid_description",
        "invalid_quantity",
        "invalid_unit_price",
    ]
    assert valid_rows(standardize(raw)).count() == 3
