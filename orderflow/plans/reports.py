"""Sales reports over the latest order state and the change log.

Each ``*_report`` builder is a lazy DataFrame -> DataFrame function; the
functions taking ``(spark, base_dir)`` build their input from the raw order
events and are the published queries.

All groupings are hash or sort aggregates with partial aggregation, so a
customer, country or product holding a large share of the rows is reduced
map-side before the shuffle. Distinct counts are exact unless the report is
explicitly approximate. Money is summed exactly as decimals, NaN skipped, and
rounded half away from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import has_text, money_sum
from orderflow.operators.apply_changes import latest_state
from orderflow.operators.changes import is_delete_status
from orderflow.operators.sales import daily_sales as daily_sales_from_latest
from orderflow.operators.sales import SALES_INPUT_COLUMNS, with_country
from orderflow.operators.standardize import standardize
from orderflow.plans.orders import build_changes, build_final
from orderflow.session import use_utc
from orderflow.sources.tables import read_order_events


# What tells a purchase and its time.
PURCHASE_COLUMNS = ["invoice_no", "stock_code", "customer_id", "invoice_timestamp", "order_date"]


def _gross(c: str = "line_amount") -> Column:
    return money_sum(c)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return build_changes(standardize(read_order_events(spark, base_dir)))


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_state(_changes(spark, base_dir), keep=SALES_INPUT_COLUMNS)


# Builders --------------------------------------------------------------------


def customer_sales_report(latest: DataFrame) -> DataFrame:
    return (
        latest.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice_no").alias("orders_count"),
            F.count(F.lit(1)).alias("order_lines_count"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            _gross().alias("gross_sales_amount"),
            F.count_distinct("country").alias("countries_count"),
            F.min("invoice_timestamp").alias("first_invoice_ts"),
            F.max("invoice_timestamp").alias("last_invoice_ts"),
        )
    )


def product_daily_report(latest: DataFrame) -> DataFrame:
    return latest.groupBy("order_date", "stock_code").agg(
        F.count_distinct("invoice_no").alias("orders_count"),
        F.count(F.lit(1)).alias("order_lines_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        _gross().alias("gross_sales_amount"),
    )


def top_stock_codes_report(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling stock codes by gross amount per country.

    The ranking window runs on one row per (country, stock code); Spark plans
    the ``rank <= k`` filter as a per-partition group limit before the
    shuffle, so a large country sends at most ``k`` rows per task."""
    per_code = with_country(latest).groupBy("country", "stock_code").agg(
        _gross().alias("gross_sales_amount"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.col("gross_sales_amount").desc_nulls_last(), F.col("stock_code"))
    )
    return (
        per_code.withColumn("sales_rank", rank)
        .filter(F.col("sales_rank") <= k)
        .select("country", F.col("sales_rank").cast("int"), "stock_code", "gross_sales_amount", "units_sold")
    )


def monthly_country_report(latest: DataFrame) -> DataFrame:
    return (
        with_country(latest)
        .withColumn("month", F.trunc("order_date", "month"))
        .groupBy("month", "country")
        .agg(
            F.count_distinct("invoice_no").alias("orders_count"),
            F.count(F.lit(1)).alias("order_lines_count"),
            F.count_distinct("customer_id").alias("customers_count"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            _gross().alias("gross_sales_amount"),
        )
    )


def promo_usage_report(latest: DataFrame) -> DataFrame:
    return (
        latest.filter(has_text("promo_code"))
        .groupBy("promo_code")
        .agg(
            F.count(F.lit(1)).alias("order_lines_count"),
            F.count_distinct("invoice_no").alias("orders_count"),
            F.count_distinct("customer_id").alias("customers_count"),
            _gross().alias("gross_sales_amount"),
        )
    )


def invoice_totals_report(latest: DataFrame) -> DataFrame:
    return latest.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("order_lines_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        _gross().alias("gross_amount"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.min("order_date").alias("order_date"),
        F.max("invoice_timestamp").alias("latest_invoice_ts"),
    )


def return_lines_report(changes: DataFrame) -> DataFrame:
    negative = F.col("quantity") < 0
    return (
        changes.filter(F.col("is_return"))
        .groupBy("order_date", "country")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            F.count_if(F.col("invoice_no").startswith("C")).alias("c_invoice_lines"),
            F.coalesce(-F.sum(F.when(negative, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
            money_sum(F.when(negative, -F.col("line_amount"))).alias("returned_amount"),
        )
    )


def delete_cause() -> Column:
    status = F.col("order_status")
    return (
        F.when(status.isin("cancelled", "canceled"), F.lit("cancelled"))
        .when(status == F.lit("deleted"), F.lit("deleted"))
        .otherwise(F.lit("return"))
    )


def delete_causes_report(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(F.col("cdc_operation") == "DELETE")
        .withColumn("cause", delete_cause())
        .groupBy("order_date", "cause")
        .agg(
            F.count(F.lit(1)).alias("delete_events"),
            F.count_distinct("order_line_key").alias("distinct_keys"),
        )
    )


def country_variants_report(clean: DataFrame) -> DataFrame:
    """Country texts that collide once case and surrounding spaces are ignored."""
    per_text = (
        clean.filter(F.col("country").isNotNull())
        .groupBy(F.lower(F.trim("country")).alias("country_group"), "country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    texts = F.count(F.lit(1)).over(Window.partitionBy("country_group"))
    return per_text.withColumn("_texts", texts).filter(F.col("_texts") >= 2).drop("_texts")


def stock_code_profile_report(changes: DataFrame) -> DataFrame:
    price = F.when(~F.isnan("unit_price"), F.col("unit_price"))
    return (
        changes.filter(F.col("cdc_operation") == "UPSERT")
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("product_description").alias("descriptions_count"),
            F.min(price).alias("min_unit_price"),
            F.max(price).alias("max_unit_price"),
            F.count_distinct(price).alias("price_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def daily_sales_rollup_report(latest: DataFrame) -> DataFrame:
    """Date-and-country, date and grand-total rows in one grouping-sets
    aggregate; distinct counts are computed per level, not summed."""
    agg = (
        with_country(latest)
        .rollup("order_date", "country")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count_distinct("invoice_no").alias("orders_count"),
            F.count(F.lit(1)).alias("order_lines_count"),
            F.count_distinct("customer_id").alias("customers_count"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            _gross().alias("gross_sales_amount"),
        )
    )
    level = F.when(F.col("_gid") == 0, "date_country").when(F.col("_gid") == 1, "date").otherwise("total")
    return agg.select(
        level.alias("level"),
        "order_date",
        "country",
        "orders_count",
        "order_lines_count",
        "customers_count",
        "units_sold",
        "gross_sales_amount",
    )


def country_running_report(sales: DataFrame) -> DataFrame:
    """Cumulative gross and orders per country over its dates.

    The window holds one row per country and date (daily sales rows), so its
    partitions are bounded by the number of dates, not by the events."""
    w = Window.partitionBy("country").orderBy("order_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = F.col("gross_sales_amount").try_cast("decimal(38,2)")
    return sales.select(
        "country",
        "order_date",
        "gross_sales_amount",
        F.sum(cents).over(running).cast("double").alias("running_gross_amount"),
        F.sum("orders_count").over(running).cast("bigint").alias("running_orders_count"),
        F.row_number().over(w).cast("int").alias("day_number"),
    )


def approx_daily_counts_report(latest: DataFrame, log2_slots: int = 12) -> DataFrame:
    """HyperLogLog estimates of the daily distinct orders and customers.

    A sketch takes a few bytes for a small group and at most about 4 KB (12
    bits) for a large one; its standard error is then under 2%."""

    def estimate(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_slots))

    return with_country(latest).groupBy("order_date", "country").agg(
        F.count(F.lit(1)).alias("order_lines_count"),
        estimate("invoice_no").alias("approx_orders_count"),
        estimate("customer_id").alias("approx_customers_count"),
    )


def is_product_return() -> Column:
    """Whether an event is on a return invoice and isn't cancelled. Only columns
    that identify an event decide, so all its deliveries agree."""
    return F.col("invoice_no").startswith("C") & (F.col("quantity") < 0) & ~is_delete_status()


def returns_with_purchases(final: DataFrame, latest: DataFrame) -> DataFrame:
    """Each returned product with the customer's last purchase before it.

    An as-of join: returns and purchases of a customer and product stand in
    one order of time, and each return looks back at the nearest purchase, so
    no pairs are made. Returns without a customer have no purchase; they are
    spread by their own key."""
    returns = (
        final.filter(is_product_return())
        .groupBy("invoice_no", "stock_code", "customer_id", "invoice_timestamp")
        .agg((-F.sum("quantity")).alias("returned_units"), money_sum(-F.col("line_amount")).alias("returned_amount"))
    )
    purchase = F.struct("invoice_no", "order_date")
    purchases = latest.filter("customer_id is not null and invoice_timestamp is not null").select(
        "invoice_no", "stock_code", "customer_id", "invoice_timestamp", purchase.alias("purchase")
    )
    both = returns.withColumn("is_return", F.lit(True)).unionByName(
        purchases.withColumn("is_return", F.lit(False)), allowMissingColumns=True
    )
    spread_key = F.when(F.col("customer_id").isNull(), F.xxhash64("invoice_no", "invoice_timestamp"))
    until_now = (
        Window.partitionBy("stock_code", "customer_id", spread_key)
        .orderBy("invoice_timestamp", "is_return", "invoice_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.withColumn("purchase", F.last("purchase", ignorenulls=True).over(until_now))
        .filter("is_return")
        .select(
            "invoice_no", "stock_code", "customer_id", "invoice_timestamp", "returned_units", "returned_amount",
            F.col("purchase.invoice_no").alias("purchase_invoice_no"),
            F.col("purchase.order_date").alias("purchase_date"),
            F.date_diff(F.to_date("invoice_timestamp"), "purchase.order_date").alias("days_to_return"),
        )
    )


def approx_quantiles_report(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per country (rank error about
    1/accuracy); each estimate is a value of the country."""
    rows = with_country(latest).filter(~F.isnan("line_amount") & F.col("line_amount").isNotNull())
    q = F.percentile_approx("line_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("country", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def frequent_stock_codes_report(latest: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``min_share`` of all current lines.

    Per-code counts are combined map-side (one row per code per task); the
    total is a scalar subquery, so no join is needed. The counts are exact,
    which is within any estimate bound."""
    total = latest.agg(F.count(F.lit(1)).alias("n"))
    n = total.scalar()
    per_code = latest.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return per_code.filter(F.col("lines_estimate") >= F.lit(min_share) * n).select(
        "stock_code",
        "lines_estimate",
        (F.col("lines_estimate") / n).alias("share_estimate"),
    )


def basket_size_report(latest: DataFrame) -> DataFrame:
    per_invoice = latest.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("basket_lines"),
        money_sum("line_amount").alias("_amount"),
    )
    return per_invoice.groupBy("basket_lines").agg(
        F.count(F.lit(1)).alias("invoices"),
        money_sum("_amount").alias("gross_sales_amount"),
    )


def source_daily_report(changes: DataFrame) -> DataFrame:
    op = F.col("cdc_operation")
    return changes.groupBy("order_date", "event_source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(op == "UPSERT").alias("upsert_events"),
        F.count_if(op == "DELETE").alias("delete_events"),
        F.count_distinct("order_line_key").alias("distinct_keys"),
    )


def channel_daily_report(latest: DataFrame) -> DataFrame:
    """Current sales per order date and sales channel (NULL channel its own group)."""
    return latest.groupBy("order_date", "event_source").agg(
        F.count_distinct("invoice_no").alias("orders_count"),
        F.count(F.lit(1)).alias("order_lines_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        _gross().alias("gross_sales_amount"),
    )


def customer_cohort_report(latest: DataFrame) -> DataFrame:
    """Customers by the month of their first current order line, and what
    each cohort buys in every later month it is active.

    Lines are first reduced to one row per customer and month (map-side
    combined, so a reseller holding a large share of the lines becomes a few
    rows); the first month is then a window over each customer's months,
    which is bounded by the calendar, not by the lines."""
    per_month = (
        latest.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("activity_month"))
        .agg(
            F.count_distinct("invoice_no").alias("_orders"),
            F.count(F.lit(1)).alias("_lines"),
            money_sum("line_amount").alias("_amount"),
        )
    )
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    cohorts = per_month.withColumn("cohort_month", first)
    return cohorts.groupBy("cohort_month", "activity_month").agg(
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since_first"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").cast("bigint").alias("orders_count"),
        F.sum("_lines").cast("bigint").alias("order_lines_count"),
        money_sum("_amount").alias("gross_sales_amount"),
    ).select(
        "cohort_month",
        "activity_month",
        "months_since_first",
        "customers",
        "orders_count",
        "order_lines_count",
        "gross_sales_amount",
    )


# Published queries -------------------------------------------------------------


def customer_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's current orders, lines, units, gross, countries and span."""
    return customer_sales_report(_latest(spark, base_dir))


def product_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales of each product on each order date."""
    return product_daily_report(_latest(spark, base_dir))


def top_stock_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling products by gross amount in each country."""
    return top_stock_codes_report(_latest(spark, base_dir))


def monthly_country_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales per calendar month and country."""
    return monthly_country_report(_latest(spark, base_dir))


def promo_code_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current business carried by each promotion code."""
    return promo_usage_report(_latest(spark, base_dir))


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invoice's current lines totalled into an order view."""
    return invoice_totals_report(_latest(spark, base_dir))


def return_lines_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return events per order date and country."""
    return return_lines_report(_changes(spark, base_dir))


def delete_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete events per order date by cause."""
    return delete_causes_report(_changes(spark, base_dir))


def country_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country names differing only in case or surrounding spaces."""
    use_utc(spark)
    return country_variants_report(standardize(read_order_events(spark, base_dir)))


def stock_code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptions, price range and active dates of each product code."""
    return stock_code_profile_report(_changes(spark, base_dir))


def daily_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales per date and country, per date and in total."""
    return daily_sales_rollup_report(_latest(spark, base_dir))


def country_running_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative gross sales and orders of each country over its dates."""
    return country_running_report(daily_sales_from_latest(_latest(spark, base_dir)))


def approx_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily distinct orders and customers per date and country."""
    return approx_daily_counts_report(_latest(spark, base_dir))


def approx_line_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of line amounts per country."""
    return approx_quantiles_report(_latest(spark, base_dir))


def approx_top_stock_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least one percent of current order lines."""
    return frequent_stock_codes_report(_latest(spark, base_dir))


def basket_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current invoices per number of lines, with their gross amount."""
    return basket_size_report(_latest(spark, base_dir))


def source_daily_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change events per order date and sales channel."""
    return source_daily_report(_changes(spark, base_dir))


def channel_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales per order date and sales channel."""
    return channel_daily_report(_latest(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer cohorts by first order month and their later monthly activity."""
    return customer_cohort_report(_latest(spark, base_dir))


def match_returns_to_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned products and the purchase each most likely came from."""
    use_utc(spark)
    clean = standardize(read_order_events(spark, base_dir))
    # Other events need not be deduplicated.
    returned = build_final(clean.filter(is_product_return()))
    return returns_with_purchases(returned, latest_state(build_changes(clean), keep=PURCHASE_COLUMNS))
