import pytest

from helpers import canonical
from orderflow.operators.expectations import Expectation, ExpectationFailed, apply_drop_rules, count_violations, violation_report
from orderflow.operators.sales import daily_sales
from orderflow.plans import publishing
from orderflow.plans.publishing import drop_with_report, expect_fail_gate, write_guarded
from orderflow.sources.store import TableStore

RULE = "quantity > 0"


def test_warn_drop_and_fail_expectations(spark, tmp_path):
    df = spark.createDataFrame([(1,), (0,), (None,)], "quantity int")
    warn = [Expectation("positive", RULE, "warn")]
    counts = count_violations(df, warn)
    assert counts == {"checked_rows": 3, "positive": 2}
    report = violation_report(df, warn).collect()
    assert [(r.rule_name, r.violations, r.checked_rows) for r in report] == [("positive", 2, 3)]
    assert apply_drop_rules(df, [Expectation("positive", RULE, "drop")]).count() == 1
    kept, observation = drop_with_report(df, Expectation("positive", RULE, "drop"))
    assert kept.count() == 1
    assert observation.get == {"input_rows": 3, "dropped_rows": 2}

    store = TableStore(spark, str(tmp_path / "store"))
    good = spark.createDataFrame([(1,)], "quantity int")
    write_guarded(store, "target", good, [Expectation("positive", RULE, "fail")], "target")
    with pytest.raises(ExpectationFailed):
        write_guarded(store, "target", df, [Expectation("positive", RULE, "fail")], "target")
    assert store.read("target").collect()[0].quantity == 1
    assert len(store.versions("target")) == 1


def _sorted(df):
    return canonical(df)


def test_gated_sales_are_computed_once(spark, small, tmp_path, monkeypatch):
    plans = {}

    def guarded(store, name, df, rule):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return 0

    monkeypatch.setattr(publishing, "try_guarded_write", guarded)
    expect_fail_gate(spark, small, TableStore(spark, str(tmp_path / "gate")))
    assert "Exchange" not in plans["daily_sales"]
