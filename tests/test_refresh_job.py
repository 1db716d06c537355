import pytest
from pyspark.sql import functions as F

from helpers import canonical
from orderflow.operators.expectations import ExpectationFailed
from orderflow.operators.standardize import standardize
from orderflow.sources.store import clustered
from orderflow.plans.orders import (
    OrderTablesJob,
    build_changes,
    build_final,
    expectation_log,
    expectation_log_rows,
    final_rule_inputs,
)
from orderflow.operators.apply_changes import latest_state
from orderflow.sources.store import TableStore
from orderflow.sources.tables import read_order_events

TABLES = [
    "standardize_orders",
    "quarantine_orders",
    "final_orders",
    "order_change_log",
    "latest_order_state",
    "daily_sales",
    "schema_audit",
    "quality_summary",
    "expectation_log",
]


def test_job_stores_every_table_and_reruns_identically(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    raw = read_order_events(spark, small)
    job = OrderTablesJob(spark, store)
    first = canonical(job.run(raw))
    assert all(len(store.versions(t)) == 1 for t in TABLES)
    clean = standardize(raw)
    changes = build_changes(clean)
    expected_log = expectation_log_rows(changes, build_final(clean), latest_state(changes))
    assert canonical(store.read("expectation_log")) == canonical(expected_log)

    second = canonical(OrderTablesJob(spark, store).run(raw))
    assert first == second
    for t in TABLES:
        assert len(store.versions(t)) == 2
        assert canonical(store.read(t)) == canonical(store.read(t, back=1)), t


def test_failed_order_date_rule_keeps_published_sales(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    job = OrderTablesJob(spark, store)
    latest = latest_state(build_changes(standardize(read_order_events(spark, small))))
    job.daily_sales(latest)
    published = canonical(store.read("daily_sales"))
    broken = latest.withColumn("order_date", F.when(F.col("quantity") > 5, F.col("order_date")))
    with pytest.raises(ExpectationFailed, match="order_date_present"):
        job.daily_sales(broken)
    assert len(store.versions("daily_sales")) == 1
    assert canonical(store.read("daily_sales")) == published


def test_command_line_refresh_and_ingest(spark, small, tmp_path, capsys):
    from orderflow.__main__ import main
    from orderflow.sources.landing import read_ingested
    from orderflow.sources.tables import LANDED_COLUMNS

    main(["refresh", small, str(tmp_path / "store")])
    assert "daily_sales rows:" in capsys.readouterr().out
    assert TableStore(spark, str(tmp_path / "store")).exists("daily_sales")

    landing = tmp_path / "landing"
    landing.mkdir()
    # A made-up landed file with one order line.
    line = "1,A,Mug,1,5/13/2026 0:00,1.5,7,Serbia,Normal,web,batch-1,2026-05-13 10:00:00,"
    (landing / "one.csv").write_text(",".join(LANDED_COLUMNS) + "\n" + line + "\n", encoding="utf-8")
    main(["ingest", str(landing), str(tmp_path / "raw"), str(tmp_path / "cp")])
    assert "raw table rows: 1" in capsys.readouterr().out
    assert read_ingested(spark, str(tmp_path / "raw")).count() == 1


def test_cluster_settings_scale_with_input():
    from orderflow.session import cluster_settings

    small_input = cluster_settings(1 << 30)
    large_input = cluster_settings(100 << 40)
    assert small_input["spark.sql.shuffle.partitions"] == "200"
    assert large_input["spark.sql.shuffle.partitions"] == "409600"
    assert large_input["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_clustered_write_splits_a_hot_key(spark):
    # A third of the rows share one customer and date.
    rows = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 7, id) as customer", "date'2026-01-01' as day")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        parts = clustered(rows, ["customer", "day"]).selectExpr("*", "spark_partition_id() as part").collect()
    finally:
        spark.conf.set(merging, "true")
    assert len({r["part"] for r in parts if r["customer"] == 7}) > 1
    assert len(parts) == 9000


def test_expectations_are_counted_without_columns_that_no_rule_reads(spark, small):
    clean = standardize(read_order_events(spark, small))
    changes = build_changes(clean)
    expected = expectation_log_rows(changes, build_final(clean), latest_state(changes))
    assert canonical(expectation_log(spark, small)) == canonical(expected)
    assert not {"product_description", "rescued_data"} & set(final_rule_inputs(clean).columns)
