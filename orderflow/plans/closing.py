"""Monthly closing of the books.

The books of a month hold what was known at its end. What arrives later, also
corrections and cancellations, is booked in the month in which it arrives, so
closed months never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import money_sum
from orderflow.operators.apply_changes import KEY, accumulate_changes, finish_state
from orderflow.operators.sales import with_country
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import build_changes
from orderflow.session import use_utc
from orderflow.sources.tables import read_order_events


def month_end_states(changes: DataFrame) -> DataFrame:
    """The state of each order line at the end of every month that changed it.

    ``booked_month`` is that month, ``replaced_month`` the next one with a
    change of the line, NULL if there is none. A line has one row per month,
    however many events it has: they are combined before the shuffle."""
    months = accumulate_changes(changes.withColumn("booked_month", F.trunc("cdc_sequence_ts", "month")), within=["booked_month"])
    parts = [c for c in months.columns if c not in (KEY, "booked_month")]
    by_month = Window.partitionBy(KEY).orderBy("booked_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = months.select(
        KEY,
        "booked_month",
        F.lead("booked_month").over(by_month).alias("replaced_month"),
        *[F.max(c).over(so_far).alias(c) for c in parts],
    )
    return finish_state(states, extra=["booked_month", "replaced_month"])


def booked_changes(changes: DataFrame) -> DataFrame:
    """Change of order lines and gross per month of booking, month of order and
    country. Each state is added in its month and taken back in the month that
    replaces it."""
    entries = with_country(month_end_states(changes)).select(
        F.trunc("order_date", "month").alias("order_month"),
        "country",
        "line_amount",
        F.explode(
            F.array(
                F.struct(F.col("booked_month").alias("month"), F.lit(1).alias("sign")),
                F.struct(F.col("replaced_month").alias("month"), F.lit(-1).alias("sign")),
            )
        ).alias("entry"),
    )
    return (
        entries.filter("entry.month is not null")
        .withColumn("signed_amount", F.col("entry.sign") * F.col("line_amount"))
        .groupBy(F.col("entry.month").alias("booked_month"), "order_month", "country")
        .agg(
            F.sum("entry.sign").alias("order_lines_change"),
            F.coalesce(money_sum("signed_amount"), F.lit(0.0)).alias("gross_change"),
        )
        .filter("order_lines_change <> 0 or gross_change <> 0")
    )


def month_end_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales booked in each month, later adjustments of earlier months included."""
    use_utc(spark)
    return booked_changes(build_changes(standardize(read_order_events(spark, base_dir))))
