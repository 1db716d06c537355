"""Diagnostics of the raw events and the derived order tables.

These reports explain what the pipeline folds away or sets aside: repeated
deliveries, exact copies, sequence ties, deletes, stale updates, unparsable
dates, rescued fields and how raw values standardize. Builders are lazy
DataFrame -> DataFrame functions; the ``(spark, base_dir)`` functions are the
published queries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import parse_invoice_time
from orderflow.operators.apply_changes import KEY, SHORT_KEY, full_key, key_activity, latest_state, latest_state_as_of, short_key
from orderflow.operators.audit import quality_summary as summarize_quality
from orderflow.operators.audit import schema_audit
from orderflow.operators.changes import change_operation, is_delete_status, order_line_key
from orderflow.operators.dealing import combine_by_key
from orderflow.operators.dedup import EVENT_IDENTITY
from orderflow.operators.standardize import FIELD_RULES, standardize
from orderflow.operators.validate import quarantine, rejection_reason, valid_rows
from orderflow.plans.orders import build_changes, build_final
from orderflow.session import use_utc
from orderflow.sources.tables import CHANGE_COLUMNS, RAW_COLUMNS, read_order_events

# Instant used by the published as-of query.
AS_OF_INSTANT = "2026-01-01 00:00:00"
# Deliveries later than this after the invoice time count as late.
LATE_AFTER_SECONDS = 7 * 24 * 3600


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_order_events(spark, base_dir)


def _count() -> Column:
    return F.count(F.lit(1))


# Builders --------------------------------------------------------------------


def reconciliation_report(raw: DataFrame) -> DataFrame:
    """Named cross-table checks, one row each. Every table is counted once."""
    clean = standardize(raw)
    rejected = quarantine(clean)
    changes = build_changes(clean)
    final = build_final(clean)
    latest = latest_state(changes)
    upserts = F.count_if(F.col("cdc_operation") == "UPSERT")
    counts = [
        (clean, {"clean": _count()}),
        (rejected, {"rejected": _count()}),
        (changes, {"changes": _count(), "upserts": upserts}),
        (final, {"final": _count()}),
        (latest, {"latest": _count(), "latest_keys": F.count_distinct("order_line_key")}),
        (schema_audit(raw, clean), {"audit": _count()}),
        (summarize_quality(clean, rejected, final, changes, latest), {"summary": _count()}),
    ]
    tables = [table.agg(*[value.alias(name) for name, value in values.items()]) for table, values in counts]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    totals = stacked.agg(*[F.max(name).alias(name) for name in stacked.columns])
    checks = [
        ("clean_rows_split", "clean", "=", "rejected + changes"),
        ("final_within_changes", "final", "<=", "changes"),
        ("latest_within_upserts", "latest", "<=", "upserts"),
        ("latest_keys_unique", "latest", "=", "latest_keys"),
        ("audit_rows", "audit", "=", "33"),
        ("summary_rows", "summary", "=", "7"),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.expr(left).cast("bigint").alias("left_value"),
            F.expr(right).cast("bigint").alias("right_value"),
            F.expr(f"{left} {relation} {right}").alias("holds"),
        )
        for name, left, relation, right in checks
    ]
    return totals.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def batch_quality(clean: DataFrame) -> DataFrame:
    """Per delivery batch: raw, rescued, rejected, upsert and delete rows in
    one aggregation over the standardized rows (each row is classified once)."""
    reason = rejection_reason()
    op = change_operation()
    return clean.groupBy("ingest_batch_id").agg(
        _count().alias("rows"),
        F.count_if(F.col("rescued_data").isNotNull()).alias("rescued_rows"),
        F.count_if(reason.isNotNull()).alias("rejected_rows"),
        F.count_if(reason.isNull() & (op == "UPSERT")).alias("upsert_rows"),
        F.count_if(reason.isNull() & (op == "DELETE")).alias("delete_rows"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def ingest_delay(changes: DataFrame) -> DataFrame:
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("invoice_timestamp")) / F.lit(1_000_000.0)
    events = changes.filter(F.col("ingest_ts").isNotNull()).withColumn("_delay", delay)
    return events.groupBy("order_date").agg(
        _count().alias("events"),
        F.count_if(F.col("_delay") > LATE_AFTER_SECONDS).alias("late_events"),
        F.count_if(F.col("_delay") < 0).alias("early_events"),
        (F.max("_delay") / F.lit(3600.0)).alias("max_delay_hours"),
        (F.count_if(F.col("_delay") > LATE_AFTER_SECONDS) / _count()).alias("late_share"),
    )


def collapsed_lines(final: DataFrame) -> DataFrame:
    keyed = final.withColumn("order_line_key", order_line_key())
    return (
        keyed.groupBy("order_line_key")
        .agg(
            F.min("invoice_no").alias("invoice_no"),
            F.min("stock_code").alias("stock_code"),
            F.min("customer_id").alias("customer_id"),
            _count().alias("final_rows"),
            F.count_distinct("quantity").alias("distinct_quantities"),
            F.bool_or(change_operation() == "DELETE").alias("has_delete"),
        )
        .filter(F.col("final_rows") >= 2)
    )


def sequence_tie_groups(changes: DataFrame) -> DataFrame:
    rest = [c for c in CHANGE_COLUMNS if c != KEY]

    def ties(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(SHORT_KEY, "cdc_sequence_ts", "cdc_sequence_batch_id").agg(
            _count().alias("events"),
            F.count_distinct(F.struct(*rest)).alias("distinct_events"),
            F.bool_or(F.col("cdc_operation") == "DELETE").alias("has_delete"),
        )
        return groups.filter(F.col("distinct_events") >= 2)

    found = combine_by_key(changes.select(short_key().alias(SHORT_KEY), *rest), [SHORT_KEY], ties)
    return found.select(full_key().alias(KEY), *found.columns[1:])


def deleted_lines(changes: DataFrame) -> DataFrame:
    """Keys with a DELETE that are not live, from the per-key activity
    aggregate (the same liveness rule as the latest state)."""
    return key_activity(changes).filter((F.col("delete_events") > 0) & ~F.col("live")).select(
        "order_line_key",
        "invoice_no",
        "stock_code",
        "customer_id",
        F.col("last_delete.ts").alias("last_delete_ts"),
        F.col("last_delete.batch").alias("last_delete_batch_id"),
        "delete_events",
        "upsert_events",
    )


def stale_upsert_keys(changes: DataFrame) -> DataFrame:
    """UPSERTs at or below their key's last DELETE sequence.

    The last DELETE per key comes from a map-side-combined aggregate and is
    joined back on the key; adaptive execution splits a skewed key's join
    partition."""
    activity = key_activity(changes).filter(F.col("last_delete").isNotNull()).select(
        "order_line_key", "last_delete", "live"
    )
    upserts = changes.filter(F.col("cdc_operation") == "UPSERT").select(
        "order_line_key", F.struct(F.col("cdc_sequence_ts").alias("ts"), F.col("cdc_sequence_batch_id").alias("batch")).alias("_seq")
    )
    stale = upserts.join(activity, "order_line_key").filter(F.col("_seq") <= F.col("last_delete"))
    return stale.groupBy("order_line_key").agg(
        _count().alias("stale_upserts"),
        F.first("last_delete.ts").alias("last_delete_ts"),
        F.first("last_delete.batch").alias("last_delete_batch_id"),
        F.first("live").alias("live"),
    )


def redeliveries(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy(*EVENT_IDENTITY)
        .agg(
            _count().alias("deliveries"),
            F.count_distinct("ingest_batch_id").alias("distinct_batches"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def exact_duplicates(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*RAW_COLUMNS).agg(_count().alias("copies")).filter(F.col("copies") >= 2)


# Fields whose raw values are profiled against their standardized form.
PROFILED_FIELDS = ["order_status", "event_source", "promo_code", "country"]


def standardization_map(raw: DataFrame) -> DataFrame:
    """Raw value -> standardized value per profiled column, with counts.

    The four columns are stacked into (column, value) pairs and counted in one
    aggregation; the standardized value is derived from the distinct value."""
    rules = dict(FIELD_RULES[field] for field in PROFILED_FIELDS)
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in rules])
        ).alias("p")
    ).select("p.*")
    counts = stacked.groupBy("column_name", "raw_value").agg(_count().alias("rows"))
    standardized = F.coalesce(*[F.when(F.col("column_name") == c, rule(F.col("raw_value"))) for c, rule in rules.items()])
    return counts.select(
        "column_name",
        "raw_value",
        standardized.alias("standardized_value"),
        "rows",
        F.when(F.col("column_name") == "order_status", is_delete_status(standardized)).alias("is_delete_status"),
    )


def rescued_fields(raw: DataFrame) -> DataFrame:
    """Top-level keys of the rescued-data JSON objects with row and distinct
    value counts; values that are not JSON objects are counted under a NULL
    field name."""
    rescued = raw.filter(F.col("_rescued_data").isNotNull()).select(
        "_rescued_data",
        F.expr("try_variant_get(try_parse_json(_rescued_data), '$', 'map<string,variant>')").alias("_obj"),
    )
    fields = rescued.filter(F.col("_obj").isNotNull()).select(F.explode("_obj").alias("field_name", "_value"))
    per_field = fields.groupBy("field_name").agg(
        _count().alias("rows"),
        F.count_distinct(F.to_json("_value")).alias("distinct_values"),
    )
    others = (
        rescued.filter(F.col("_obj").isNull())
        .agg(_count().alias("rows"), F.count_distinct("_rescued_data").alias("distinct_values"))
        .filter(F.col("rows") > 0)
        .select(F.lit(None).cast("string").alias("field_name"), "rows", "distinct_values")
    )
    return per_field.unionByName(others)


def unparsed_dates(raw: DataFrame) -> DataFrame:
    return (
        raw.filter(F.col("InvoiceDate").isNotNull() & parse_invoice_time("InvoiceDate").isNull())
        .groupBy(F.col("InvoiceDate").alias("invoice_date_raw"))
        .agg(_count().alias("rows"), F.min("InvoiceNo").alias("example_invoice_no"))
    )


# Published queries -------------------------------------------------------------


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-table checks of the derived order tables."""
    return reconciliation_report(_raw(spark, base_dir))


def batch_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, rescued, rejected, upserts and deletes per delivery batch."""
    return batch_quality(standardize(_raw(spark, base_dir)))


def ingest_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late events arrive after their invoice time, per order date."""
    return ingest_delay(build_changes(standardize(_raw(spark, base_dir))))


def collapsed_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line keys covering several distinct deduplicated events."""
    return collapsed_lines(build_final(standardize(_raw(spark, base_dir))))


def sequence_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change events of one key sharing a sequence but differing in content."""
    return sequence_tie_groups(build_changes(standardize(_raw(spark, base_dir))))


def deleted_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines removed by a delete and not live now."""
    return deleted_lines(build_changes(standardize(_raw(spark, base_dir))))


def stale_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts that a delete with an equal or later sequence overrides."""
    return stale_upsert_keys(build_changes(standardize(_raw(spark, base_dir))))


def redelivered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events delivered more than once."""
    return redeliveries(valid_rows(standardize(_raw(spark, base_dir))))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows delivered more than once with identical content."""
    return exact_duplicates(_raw(spark, base_dir))


def latest_state_at_instant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest state as it stood at the start of 2026."""
    return latest_state_as_of(build_changes(standardize(_raw(spark, base_dir))), AS_OF_INSTANT)


def standardization_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How raw status, channel, promo and country values standardize."""
    return standardization_map(_raw(spark, base_dir))


def rescued_field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field names inside the rescued-data JSON, with row and value counts."""
    return rescued_fields(_raw(spark, base_dir))


def unparsed_invoice_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice-date texts that do not fit the expected pattern."""
    return unparsed_dates(_raw(spark, base_dir))
