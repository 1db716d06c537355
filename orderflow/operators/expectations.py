"""Row expectations: named SQL conditions with an action.

* ``warn`` -- count violations, keep every row;
* ``drop`` -- count violations and remove the violating rows;
* ``fail`` -- count violations and stop before anything is written.

A row violates a rule when its condition is false or NULL. All rules of a
table are counted in one aggregation pass (or one ``observe`` on a stream),
before any drop rule removes rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")
log = logging.getLogger("orderflow.expectations")


@dataclass(frozen=True)
class Expectation:
    name: str
    condition: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown expectation action {self.action!r}")

    def met(self) -> Column:
        """True only where the condition is true (NULL counts as a violation)."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a ``fail`` expectation has violations."""

    def __init__(self, dataset: str, rule: str, violations: int):
        super().__init__(f"expectation {rule!r} on {dataset!r} failed: {violations} violating rows")
        self.dataset = dataset
        self.rule = rule
        self.violations = violations


def expectations(rules: Mapping[str, str | tuple[str, str]], action: str = "warn") -> list[Expectation]:
    """Build expectations from ``{name: condition}`` or ``{name: (condition, action)}``."""
    out = []
    for name, spec in rules.items():
        if isinstance(spec, tuple):
            out.append(Expectation(name, spec[0], spec[1]))
        else:
            out.append(Expectation(name, spec, action))
    return out


def violation_columns(rules: list[Expectation]) -> list[Column]:
    """Aggregate expressions: ``checked_rows`` and one violation count per rule."""
    return [F.count(F.lit(1)).alias("checked_rows")] + [
        F.count_if(~r.met()).alias(r.name) for r in rules
    ]


def violation_report(df: DataFrame, rules: list[Expectation], dataset: str | None = None) -> DataFrame:
    """One row per rule: rule_name, violations, checked_rows (one pass)."""
    counts = df.agg(*violation_columns(rules))
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.name).alias("rule_name"),
                        F.lit(r.action).alias("action"),
                        F.col(f"`{r.name}`").alias("violations"),
                        F.col("checked_rows").alias("checked_rows"),
                    )
                    for r in rules
                ]
            )
        ).alias("r")
    ).select("r.*")
    if dataset is not None:
        stacked = stacked.select(F.lit(dataset).alias("dataset"), "*")
    return stacked


def count_violations(df: DataFrame, rules: list[Expectation]) -> dict[str, int]:
    """Evaluate all rules in one job; returns ``{rule: violations, 'checked_rows': n}``."""
    row = df.agg(*violation_columns(rules)).first()
    return {k: int(v) for k, v in row.asDict().items()}


def log_counts(dataset: str, counts: Mapping[str, int], rules: list[Expectation]) -> None:
    """Report violation counts: one log line per rule."""
    for r in rules:
        log.info(
            "%s: %s (%s) %d of %d rows violate", dataset, r.name, r.action, counts[r.name], counts["checked_rows"]
        )


def check_fail_rules(dataset: str, counts: Mapping[str, int], rules: list[Expectation]) -> None:
    for r in rules:
        if r.action == "fail" and counts.get(r.name, 0) > 0:
            raise ExpectationFailed(dataset, r.name, counts[r.name])


def apply_drop_rules(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    kept = df
    for r in rules:
        if r.action == "drop":
            kept = kept.filter(r.met())
    return kept


def observe_expectations(df: DataFrame, name: str, rules: list[Expectation]) -> DataFrame:
    """Attach the violation counts as observed metrics (works on streams:
    each micro-batch reports its own counts in the query progress)."""
    return df.observe(name, *violation_columns(rules))
