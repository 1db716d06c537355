"""The job over landed files equals one batch run, whatever happens between."""

from datetime import datetime
from pyspark.sql import functions as F
from orderflow.operators.sales import daily_sales
from orderflow.plans.orders import build_changes
from orderflow.sources.tables import CHANGE_SCHEMA
from orderflow.streaming.keyed_state import KeyedState


def event(invoice, quantity=2, status="Normal", hour=10, promo="", price="1.5"):
    """A made-up landed line."""
    return f"{invoice},ABC,Mug,{quantity},5/13/2026 0:00,{price},101,Serbia,{status},web,batch-1,2026-05-13 {hour}:00:00,{promo}"


WAVES = [
    {"new": [event(1), event(2), event(3, hour=12, status="cancelled"), event(4, price="cheap")]},
    # An older upsert of a deleted line, a partial update, and a file sent again.
    {"late": [event(3, hour=11), event(1, 5, hour=13, promo="SAVE10")], "new_again": [event(1), event(2), event(3, hour=12, status="cancelled"), event(4, price="cheap")]},
    {"last": [event(1, 6, hour=14), event(2, status="deleted", hour=15), event(5)]},
]


def test_state_reads_only_buckets_of_touched_keys(spark, tmp_path):
    keys = spark.range(200).select(F.col("id").cast("string").alias("order_line_key"), F.lit("UPSERT").alias("cdc_operation"))
    filled = {"cdc_sequence_ts": F.lit(datetime(2026, 1, 1)), "cdc_sequence_batch_id": F.lit("b"), "quantity": F.lit(1)}
    changes = keys.select(*[filled.get(f.name, F.col(f.name) if f.name in keys.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA])
    state = KeyedState(spark, f"{tmp_path}/state", buckets=16)
    assert state.merge(changes, 0) == []
    few = changes.filter("order_line_key in ('3', '7')")
    assert 1 <= len(state.merge(few.withColumn("quantity", F.lit(9)).withColumn("cdc_sequence_batch_id", F.lit("c")), 1)) <= 2
    assert state.merge(few, 1) == []
    # The number of buckets stays as it was.
    rows = KeyedState(spark, f"{tmp_path}/state", buckets=4).read().collect()
    assert len(rows) == 200 and {r["order_line_key"] for r in rows if r["_ups"]["row"]["quantity"] == 9} == {"3", "7"}
