"""Validation rules for standardized order events.

The rules are written once, as an ordered list, and drive both the quarantine
(first failed rule as ``rejection_reason``) and the valid-row filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import is_blank


# Rejection reasons in priority order: the first broken rule names a row.
REJECTION_REASONS = [
    "rescued_data_present",
    "missing_invoice_no",
    "missing_stock_code",
    "invalid_description",
    "invalid_invoice_timestamp",
    "invalid_quantity",
    "invalid_unit_price",
]


def validation_rules() -> list[tuple[str, Column]]:
    """(reason, condition that breaks the rule), in priority order.

    Every condition is NULL-free, so a row either breaks a rule or not. A NaN
    or zero price, a negative quantity and a NULL customer, country or status
    all pass.
    """
    broken = [
        F.col("has_rescued_data"),
        is_blank("invoice_no"),
        is_blank("stock_code"),
        is_blank("product_description") | (F.col("product_description") == F.lit("?")),
        F.col("invoice_timestamp").isNull(),
        F.col("quantity").isNull() | (F.col("quantity") == 0),
        F.col("unit_price").isNull() | (F.col("unit_price") < 0),
    ]
    return list(zip(REJECTION_REASONS, broken))


def rejection_reason() -> Column:
    """The first rule a row breaks, or NULL for a valid row."""
    expr = None
    for name, broken in validation_rules():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def with_rejection_reason(clean: DataFrame) -> DataFrame:
    return clean.withColumn("rejection_reason", rejection_reason())


def quarantine(clean: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the first broken rule."""
    return with_rejection_reason(clean).filter(F.col("rejection_reason").isNotNull())


def valid_rows(clean: DataFrame) -> DataFrame:
    """Rows breaking no rule, with the 19 standardized columns."""
    return clean.filter(rejection_reason().isNull())
