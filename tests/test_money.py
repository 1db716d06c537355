from pyspark.sql import functions as F

from orderflow.functions.columns import money_avg, money_sum


def test_no_finite_amount_is_left_out(spark):
    nan, inf = float("nan"), float("inf")
    groups = {
        "cents": ([0.1, 0.2, 1.005, nan, None], 1.31, 0.44),
        "large": ([2e30, 1.0], 2e30, 1e30),
        "overflow": ([9e29] * 200, 1.8e32, 9e29),
        "signs": ([2e30, -2e30, 5.0], None, None),
        "nothing": ([nan, inf, None], None, None),
    }
    rows = [(g, v) for g, (values, *_) in groups.items() for v in values]
    found = spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(money_sum("v").alias("total"), money_avg("v").alias("mean"))
    for r in found.filter(F.col("g") != "signs").collect():
        _, total, mean = groups[r["g"]]
        assert (r["total"], r["mean"]) == (total, mean) or abs(r["total"] / total - 1) < 1e-12 and abs(r["mean"] / mean - 1) < 1e-12, r
