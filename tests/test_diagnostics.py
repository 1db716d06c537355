"""Diagnostics without reference SQL, against plain-Python recomputation."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import raw_df, raw_row
from orderflow.plans.diagnostics import rescued_fields
from orderflow.sources.tables import read_order_events


def test_rescued_field_counts(spark, small):
    # Made-up rescued values, including text that is not a JSON object.
    extra = [
        raw_row(_rescued_data='{"coupon": "X", "Quantity": "many"}'),
        raw_row(_rescued_data='{"coupon":"X"}'),
        raw_row(_rescued_data='{"coupon": 5}'),
        raw_row(_rescued_data="[1, 2]"),
        raw_row(_rescued_data="not json"),
        raw_row(_rescued_data="not json"),
        raw_row(_rescued_data="{}"),
    ]
    raw = read_order_events(spark, small).unionByName(raw_df(spark, *extra))
    rows = defaultdict(int)
    values = defaultdict(set)
    for r in raw.filter(F.col("_rescued_data").isNotNull()).collect():
        try:
            obj = json.loads(r._rescued_data)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            for k, v in obj.items():
                rows[k] += 1
                values[k].add(json.dumps(v, sort_keys=True))
        else:
            rows[None] += 1
            values[None].add(r._rescued_data)
    got = {r.field_name: (r.rows, r.distinct_values) for r in rescued_fields(raw).collect()}
    assert got == {k: (rows[k], len(values[k])) for k in rows}
    assert got["coupon"][1] >= 2 and got[None][0] >= 3
