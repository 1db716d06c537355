"""Column expressions shared by the operators."""

from orderflow.functions.columns import (
    has_text,
    is_blank,
    money,
    money_avg,
    money_sum,
    not_nan,
    parse_invoice_time,
    round_money,
    sequence,
)

__all__ = [
    "has_text",
    "is_blank",
    "money",
    "money_avg",
    "money_sum",
    "not_nan",
    "parse_invoice_time",
    "round_money",
    "sequence",
]
