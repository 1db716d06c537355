"""Sales measures over the latest order state.

Distinct counts are exact (``count(DISTINCT ...)``); money is summed and
averaged exactly as decimals and rounded half away from zero to cents.
All groupings are hash aggregates with partial aggregation, so a country or
customer holding a large share of rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import has_text, money_avg, money_sum, round_money

SALES_COLUMNS = [
    "order_date",
    "country",
    "orders_count",
    "order_lines_count",
    "customers_count",
    "units_sold",
    "gross_sales_amount",
    "avg_unit_price",
    "promo_order_lines_count",
    "latest_invoice_ts",
    "avg_order_value",
]
# What sales reports read of the latest state; the rest need not be folded for them.
SALES_INPUT_COLUMNS = [
    "invoice_no",
    "stock_code",
    "customer_id",
    "quantity",
    "unit_price",
    "line_amount",
    "invoice_timestamp",
    "order_date",
    "country",
    "event_source",
    "promo_code",
]
SALES_KEY = ["order_date", "country"]
SALES_MEASURES = [c for c in SALES_COLUMNS if c not in SALES_KEY]


def with_country(latest: DataFrame) -> DataFrame:
    """Rows that have a country (not NULL, not only spaces)."""
    return latest.filter(has_text("country"))


def daily_sales_measures(latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Nine measures per order date and country, without expectations. With the
    columns ``within``, each of their values has sales of its own."""
    agg = latest.groupBy(*within, *SALES_KEY).agg(
        F.count_distinct("invoice_no").alias("orders_count"),
        F.count(F.lit(1)).alias("order_lines_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("line_amount").alias("gross_sales_amount"),
        money_avg("unit_price").alias("avg_unit_price"),
        F.count_if(has_text("promo_code")).alias("promo_order_lines_count"),
        F.max("invoice_timestamp").alias("latest_invoice_ts"),
    )
    orders = F.greatest(F.col("orders_count"), F.lit(1))
    return agg.select(
        *within,
        "order_date",
        "country",
        "orders_count",
        "order_lines_count",
        "customers_count",
        "units_sold",
        "gross_sales_amount",
        "avg_unit_price",
        "promo_order_lines_count",
        "latest_invoice_ts",
        # Cents divided by an integer keep about 16 decimals, so rounding
        # to cents happens once. Amounts beyond that have no cents.
        F.coalesce(
            round_money(F.col("gross_sales_amount").try_cast("decimal(24,2)") / orders), F.col("gross_sales_amount") / orders
        ).alias("avg_order_value"),
    )


def daily_sales(latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Daily sales per order date and country from rows that have a country."""
    return daily_sales_measures(with_country(latest), within)


# Expectations declared on the daily sales table.
DAILY_SALES_INPUT_EXPECTATIONS = {
    "order_date_present": ("order_date IS NOT NULL", "fail"),
    "country_present": ("country IS NOT NULL AND trim(country) <> ''", "drop"),
}
DAILY_SALES_OUTPUT_EXPECTATIONS = {
    "non_negative_sales": ("gross_sales_amount >= 0", "warn"),
}
