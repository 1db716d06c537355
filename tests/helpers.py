"""Row builders shared by the tests."""

from __future__ import annotations

from datetime import datetime

from orderflow.sources.tables import RAW_SCHEMA

# A made-up order event; tests change single fields of it.
BASE_ROW = {
    "InvoiceNo": "123",
    "StockCode": "ABC",
    "Description": "Valid",
    "Quantity": 1,
    "InvoiceDate": "5/13/2026 0:00",
    "UnitPrice": 10.0,
    "CustomerID": 101,
    "Country": "Serbia",
    "order_status": "Normal",
    "event_source": "api",
    "ingest_batch_id": "batch-1",
    "ingest_ts": None,
    "promo_code": None,
    "_rescued_data": None,
}


def raw_row(**changes):
    row = dict(BASE_ROW)
    row.update(changes)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def raw_df(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_SCHEMA)


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def canonical(df):
    """Rows of ``df`` as a sorted list of tuples, NaN made comparable."""
    rows = [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)
