"""Keep the newest delivery of each event.

Implemented as a keyed ``max`` over a struct that leads with the ordering
columns, not as a ranking window: an event redelivered millions of times
collapses to one row per task before the shuffle, arrival order doesn't matter
(the same code maintains the table from a stream), and ties are broken
deterministically by the rest of the row instead of by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.dealing import combine_by_key

# The columns that identify one order event across redeliveries.
EVENT_IDENTITY = [
    "invoice_no",
    "stock_code",
    "customer_id",
    "invoice_timestamp",
    "quantity",
    "unit_price",
    "order_status",
    "event_source",
    "promo_code",
]
# Newest delivery first: greater ingest time, then greater batch id as text;
# NULL sorts lowest.
DELIVERY_ORDER = ["ingest_ts", "ingest_batch_id"]


def newest_delivery_struct(columns: Sequence[str], order: Sequence[str] = DELIVERY_ORDER):
    """A struct whose ordering is the delivery order, then the whole row."""
    return F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in columns],
    )


def newest_per_identity(
    rows: DataFrame,
    identity: Sequence[str] = EVENT_IDENTITY,
    order: Sequence[str] = DELIVERY_ORDER,
    near: Sequence[str] = (),
) -> DataFrame:
    """One row per identity (NULL equal to NULL, NaN to NaN): the delivery
    greatest in ``order`` with NULLs lowest, taken whole. With ``near``, columns of
    the identity, the rows come in ranges of these columns."""
    return finish_newest(accumulate_newest(rows, identity, order, near), rows.columns)


def accumulate_newest(rows: DataFrame, identity=EVENT_IDENTITY, order=DELIVERY_ORDER, near: Sequence[str] = ()) -> DataFrame:
    """Per-identity accumulator (identity columns plus ``_row``) that can be
    merged again with :func:`merge_newest`; used by the streaming form."""
    newest = F.max(newest_delivery_struct(rows.columns, order)).alias("_row")
    # Dealt by the leading columns, which hold no floating-point numbers.
    keys = list(dict.fromkeys([*near, *identity[:3]]))
    return combine_by_key(rows, keys, lambda part: part.groupBy(*identity).agg(newest), in_ranges=bool(near))


def merge_newest(acc: DataFrame, identity=EVENT_IDENTITY) -> DataFrame:
    # An identity has one row per batch at most, so there is little to combine before the shuffle.
    return acc.repartition(*identity[:3]).groupBy(*identity).agg(F.max("_row").alias("_row"))


def finish_newest(acc: DataFrame, columns: Sequence[str]) -> DataFrame:
    return acc.select(*[F.col("_row")[c].alias(c) for c in columns])
