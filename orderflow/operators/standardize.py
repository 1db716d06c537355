"""Raw order events to the 19 standardized columns.

A single stateless projection: no row is dropped, so it runs the same on a
batch DataFrame and on a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import parse_invoice_time


def delivered(value: Column) -> Column:
    """The value exactly as it was delivered."""
    return value


def tidy(value: Column) -> Column:
    """Free text without surrounding spaces; other white space stays."""
    return F.trim(value)


def code_word(value: Column) -> Column:
    """A word from a fixed set, whose letter case carries no meaning."""
    return F.lower(tidy(value))


def number(kind: str) -> Callable[[Column], Column]:
    """A number of the given type, NULL where the value is none."""
    return lambda value: value.try_cast(kind)


# How each standardized field is read: its raw column and the rule for it.
FIELD_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "invoice_no": ("InvoiceNo", delivered),
    "stock_code": ("StockCode", delivered),
    "product_description": ("Description", tidy),
    "quantity": ("Quantity", number("int")),
    "invoice_date_raw": ("InvoiceDate", delivered),
    "unit_price": ("UnitPrice", number("double")),
    "customer_id": ("CustomerID", number("bigint")),
    "country": ("Country", tidy),
    "order_status": ("order_status", code_word),
    "event_source": ("event_source", code_word),
    "ingest_batch_id": ("ingest_batch_id", delivered),
    "ingest_ts": ("ingest_ts", delivered),
    "promo_code": ("promo_code", tidy),
    "rescued_data": ("_rescued_data", delivered),
}


def derived_fields() -> dict[str, Column]:
    """What follows from the read fields of a row."""
    invoiced_at = parse_invoice_time(F.col("invoice_date_raw"))
    return {
        "invoice_timestamp": invoiced_at,
        "order_date": F.to_date(invoiced_at),
        "has_rescued_data": F.col("rescued_data").isNotNull(),
        "is_return": F.col("invoice_no").startswith("C") | (F.col("quantity") < 0),
        "line_amount": F.round(F.col("quantity") * F.col("unit_price"), 2),
    }


CLEAN_COLUMNS = [
    *FIELD_RULES,
    "invoice_timestamp",
    "order_date",
    "has_rescued_data",
    "is_return",
    "line_amount",
]


def standardize(raw: DataFrame) -> DataFrame:
    """Apply each field's rule, then add the derived fields."""
    read = raw.select([rule(F.col(column)).alias(field) for field, (column, rule) in FIELD_RULES.items()])
    return read.withColumns(derived_fields()).select(CLEAN_COLUMNS)
