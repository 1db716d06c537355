"""Customer segments by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.plans.reports import customer_sales_summary
from orderflow.session import new_work_dir
from orderflow.sources.store import TableStore

SEGMENTS = 5
# k-means can end in a poor grouping, so the best of several starts is taken.
STARTS = 8
MEASURES = ["recency_days", "orders_count", "gross_sales_amount"]
FEATURES = [f"{name}_scaled" for name in MEASURES]


def buying_measures(summary: DataFrame) -> DataFrame:
    """Days since the last purchase, orders and gross of each customer."""
    newest = summary.agg(F.max(F.to_date("last_invoice_ts"))).scalar()
    return summary.select(
        "customer_id",
        F.date_diff(newest, F.to_date("last_invoice_ts")).alias("recency_days"),
        "orders_count",
        F.coalesce("gross_sales_amount", F.lit(0.0)).alias("gross_sales_amount"),
    )


def scaled_points(customers: DataFrame) -> DataFrame:
    """The distinct measures with the number of customers that have them, and
    their logarithms scaled to mean 0 and standard deviation 1."""
    logs = {name: F.log1p(F.col(name)) for name in MEASURES}
    shape = customers.agg(
        *[F.avg(log).alias(f"{name}_mean") for name, log in logs.items()], *[F.stddev_pop(log).alias(f"{name}_spread") for name, log in logs.items()]
    ).first()

    def scaled(name: str):
        spread = shape[f"{name}_spread"]
        return (logs[name] - shape[f"{name}_mean"]) / spread if spread else F.lit(0.0)

    points = customers.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("customers"))
    return points.select("*", *[scaled(name).alias(feature) for name, feature in zip(MEASURES, FEATURES)])


def fit_groups(points: DataFrame) -> KMeansModel:
    """The closest grouping that k-means finds from several starts, half of them
    from random points and half from points that lie apart."""
    kmeans = KMeans(k=SEGMENTS, weightCol="customers", maxIter=200, tol=1e-5)
    starts = [{kmeans.seed: seed, kmeans.initMode: ("random", "k-means||")[seed % 2]} for seed in range(STARTS)]
    return min((kmeans.fit(points, start) for start in starts), key=lambda model: model.summary.trainingCost)


def grouped_points(points: DataFrame) -> DataFrame:
    """``points`` with the number of their group in ``prediction``."""
    if points.limit(SEGMENTS).count() < SEGMENTS:
        return points.withColumn("prediction", F.row_number().over(Window.orderBy(*MEASURES)))
    return fit_groups(points).transform(points)


def segment_customers(summary: DataFrame, work: TableStore) -> DataFrame:
    """Each customer's measures and segment, 1 for the one with the highest mean
    gross. Customers with equal measures share a segment; if there are fewer
    different ones than segments, each is a segment."""
    work.write("customers", buying_measures(summary))
    customers = work.read("customers")
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(None).cast("int"))
    work.write("points", VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled_points(customers)))
    points = work.read("points")
    work.write("grouped", grouped_points(points))
    grouped = work.read("grouped")
    gross = F.sum(F.col("gross_sales_amount") * F.col("customers")) / F.sum("customers")
    # One row per segment.
    order = [r["prediction"] for r in grouped.groupBy("prediction").agg(gross.alias("gross")).orderBy(F.desc("gross"), "prediction").collect()]
    segment = F.array_position(F.array(*map(F.lit, order)), F.col("prediction")).cast("int")
    return customers.join(grouped.select(*MEASURES, segment.alias("segment")), MEASURES).select("customer_id", *MEASURES, "segment")


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five groups of customers with similar buying habits."""
    return segment_customers(customer_sales_summary(spark, base_dir), TableStore(spark, new_work_dir(spark, "segments")))
