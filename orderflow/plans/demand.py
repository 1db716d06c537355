"""Unusual order counts and expected product demand."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import latest_state_as_of
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import build_changes, daily_sales
from orderflow.session import use_utc
from orderflow.sources.tables import read_order_events

# A count is compared with those of the same weekday in this many earlier weeks.
COMPARED_WEEKS = 8
# It is unusual if it is off by more than this many usual deviations.
DEVIATIONS = 5

# Demand is forecast from what was known on this Monday.
FORECAST_FROM = "2026-11-30"
HISTORY_WEEKS = 52
FORECAST_WEEKS = 4


def _median(values: Column) -> Column:
    """Median of an array with :data:`COMPARED_WEEKS` numbers."""
    ordered = F.array_sort(values)
    return (ordered[(COMPARED_WEEKS - 1) // 2] + ordered[COMPARED_WEEKS // 2]) / 2


def unusual_order_counts(sales: DataFrame) -> DataFrame:
    """Dates on which a country's ``orders_count`` is far from its usual level
    on that weekday. Dates without sales count 0, from a country's first date on."""
    last = sales.agg(F.max("order_date")).scalar()
    first = sales.groupBy("country").agg(F.min("order_date").alias("first"))
    dates = first.select("country", F.explode(F.sequence("first", last)).alias("order_date"))
    counts = dates.join(sales.select("order_date", "country", "orders_count"), ["order_date", "country"], "left").fillna(0, ["orders_count"])

    by_date = Window.partitionBy("country").orderBy("order_date")
    earlier = [F.lag("orders_count", 7 * week).over(by_date) for week in range(1, COMPARED_WEEKS + 1)]
    off = F.col("orders_count") - F.col("usual_orders")
    return (
        counts.withColumn("earlier", F.array(*earlier))
        .filter(F.col("earlier")[COMPARED_WEEKS - 1].isNotNull())
        .withColumn("usual_orders", _median(F.col("earlier")))
        .withColumn("usual_deviation", _median(F.transform("earlier", lambda n: F.abs(n - F.col("usual_orders")))))
        .filter((F.col("usual_deviation") > 0) & (F.abs(off) > DEVIATIONS * F.col("usual_deviation")))
        .select(
            "order_date", "country", "orders_count", "usual_orders", "usual_deviation", F.when(off < 0, "low").otherwise("high").alias("direction")
        )
    )


def product_demand(known: DataFrame, start: str = FORECAST_FROM) -> DataFrame:
    """Weekly units of each product in the weeks from ``start``, as a middle and
    a high estimate: the levels that its last :data:`HISTORY_WEEKS` weeks stayed
    within half and nine tenths of the time. Weeks without sales count 0.

    ``known`` is the latest state as it stood at ``start``, a Monday."""
    monday = F.to_date(F.lit(start))
    history = known.filter((F.col("order_date") >= F.date_sub(monday, 7 * HISTORY_WEEKS)) & (F.col("order_date") < monday))
    weeks = history.groupBy("stock_code", F.date_trunc("week", "order_date").alias("week")).agg(F.sum("quantity").alias("units"))
    # At most one number per week.
    sold = weeks.groupBy("stock_code").agg(F.collect_list("units").alias("sold"))
    units = F.array_sort(F.concat("sold", F.array_repeat(F.lit(0).cast("bigint"), F.lit(HISTORY_WEEKS) - F.size("sold"))))

    def level(percent: int) -> Column:
        return F.col("units")[ceil(percent * HISTORY_WEEKS / 100) - 1].cast("double")

    return sold.select("stock_code", units.alias("units")).select(
        "stock_code",
        F.explode(F.array(*[F.date_add(monday, 7 * week) for week in range(FORECAST_WEEKS)])).alias("week_start"),
        level(50).alias("units_p50"),
        level(90).alias("units_p90"),
    )


def order_count_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a country has far fewer or more orders than usual."""
    return unusual_order_counts(daily_sales(spark, base_dir))


def forecast_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected weekly units of each product in the next four weeks."""
    use_utc(spark)
    changes = build_changes(standardize(read_order_events(spark, base_dir)))
    return product_demand(latest_state_as_of(changes, f"{FORECAST_FROM} 00:00:00", keep=["stock_code", "order_date", "quantity"]))
