import json
from collections import Counter
from datetime import datetime
from itertools import combinations

from helpers import raw_df, raw_row

from orderflow.operators.apply_changes import latest_state
from orderflow.operators.standardize import standardize
from orderflow.plans.baskets import products_bought_together
from orderflow.plans.orders import build_changes
from orderflow.sources.tables import read_order_events


def test_pairs_equal_a_brute_force_count(spark, small):
    baskets = {}
    for r in latest_state(build_changes(standardize(read_order_events(spark, small)))).select("invoice_no", "stock_code").collect():
        baskets.setdefault(r[0], set()).add(r[1])
    codes = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    n = len(baskets)
    expected = {
        (a, b, k, codes[a], codes[b], k / n, k / codes[a], k / codes[b], round(k / codes[a] / (codes[b] / n), 9)) for (a, b), k in pairs.items() if 100 * k >= n
    }
    found = {(*r[:8], round(r["lift"], 9)) for r in products_bought_together(spark, small).collect()}
    assert expected and found == expected


def rejected_rows(spark):
    """Made-up events, each with what becomes of it."""
    price = {"UnitPrice": None}
    cases = [
        (raw_row(InvoiceDate=" 5/13/26 7:05 "), (datetime(2026, 5, 13, 7, 5), 10.0)),
        (raw_row(InvoiceDate="5/13/2026 7:05:09"), (datetime(2026, 5, 13, 7, 5, 9), 10.0)),
        (raw_row(InvoiceDate="2026-05-13 07:05:00", Description="?"), None),
        (raw_row(InvoiceDate="2/30/26 7:05"), None),
        (raw_row(InvoiceDate="2026-05-13 7:05:00"), None),
        (raw_row(**price, _rescued_data='{"UnitPrice": "1,25", "gift_note": "x"}'), (datetime(2026, 5, 13), 1.25)),
        (raw_row(**price, _rescued_data='{"UnitPrice": "1,255"}'), None),
        (raw_row(**price, _rescued_data='{"gift_note": "x"}'), None),
        (raw_row(_rescued_data='{"coupon": "x"}'), (datetime(2026, 5, 13), 10.0)),
        (raw_row(_rescued_data='{"Quantity": "many"}'), None),
        (raw_row(_rescued_data="{}"), (datetime(2026, 5, 13), 10.0)),
        (raw_row(_rescued_data="[1]"), None),
        (raw_row(_rescued_data="{broken"), None),
    ]
    numbered = [(("N%d" % i, *row[1:]), becomes) for i, (row, becomes) in enumerate(cases)]
    return raw_df(spark, *[row for row, _ in numbered for _ in range(2)]), {row[0]: b for row, b in numbered if b}
