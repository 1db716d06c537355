"""Products that are often bought together.

Only products in at least a hundredth of all baskets can be in a pair that is.
All others are dropped before pairs are formed, which keeps the largest
invoices cheap: they are paired over frequent products alone, and in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.apply_changes import latest_state
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import build_changes
from orderflow.session import new_work_dir, use_utc
from orderflow.sources.tables import read_order_events


def frequent_pairs(items: DataFrame, baskets: int, percent: int = 1) -> DataFrame:
    """Pairs of codes in ``percent`` of all ``baskets`` or more, with their
    counts, from distinct ``items`` (invoice_no, stock_code).

    Pairs are counted in each task before they are shuffled."""
    orders = items.groupBy("stock_code").agg(F.count("*").alias("orders"))
    frequent = orders.filter(F.col("orders") * 100 >= baskets * percent)
    codes = items.join(frequent, "stock_code").groupBy("invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    # Every code with those after it; the last has none.
    with_later = F.transform("codes", lambda a, i: F.transform(F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = codes.select(F.explode(F.flatten(with_later)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("together"))
    return (
        pairs.filter(F.col("together") * 100 >= baskets * percent)
        .join(frequent.select(F.col("stock_code").alias("a"), F.col("orders").alias("orders_a")), "a")
        .join(frequent.select(F.col("stock_code").alias("b"), F.col("orders").alias("orders_b")), "b")
    )


def bought_together_report(latest: DataFrame, percent: int = 1) -> DataFrame:
    """Support, confidence and lift of frequent pairs, from the latest state."""
    spark = latest.sparkSession
    path = new_work_dir(spark, "basket_items")
    latest.select("invoice_no", "stock_code").distinct().write.parquet(path)
    items = spark.read.parquet(path)
    baskets = items.select(F.count_distinct("invoice_no")).first()[0]
    confidence = F.col("together") / F.col("orders_a")
    return frequent_pairs(items, baskets, percent).select(
        F.col("a").alias("stock_code_a"),
        F.col("b").alias("stock_code_b"),
        F.col("together").alias("orders_together"),
        "orders_a",
        "orders_b",
        (F.col("together") / baskets).alias("support"),
        confidence.alias("confidence_a_to_b"),
        (F.col("together") / F.col("orders_b")).alias("confidence_b_to_a"),
        (confidence / (F.col("orders_b") / baskets)).alias("lift"),
    )


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in at least one percent of all current invoices."""
    use_utc(spark)
    return bought_together_report(latest_state(build_changes(standardize(read_order_events(spark, base_dir)))))
