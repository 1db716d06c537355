"""Reference SQL for DuckDB that states what some queries return.

Each ``<query>.sql`` file is the final SELECT of one query; it may use the
shared definitions in ``order_tables.sql`` (standardized events as
``clean``, with their first failed rule as ``classified``, and the change
log as ``changes``). The statements read views named ``order_events`` and
``landing_lines``.
"""

from __future__ import annotations

from importlib import resources

QUERIES = [
    "standardize_orders",
    "quarantine_orders",
    "rejection_reason_counts",
    "order_change_log",
    "delete_causes",
    "source_daily_events",
    "batch_quality_report",
    "stock_code_profile",
    "unparsed_invoice_dates",
    "exact_duplicate_rows",
    "schema_audit",
    "expect_report_clean",
    "deleted_order_lines",
    "return_lines_summary",
    "ingest_delay_profile",
    "redelivered_events",
    "stale_upserts",
    "collapsed_order_lines",
    "country_variants",
    "standardization_profile",
    "landing_malformed_lines",
]


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    shared = "\n".join(line for line in _text("order_tables").splitlines() if not line.startswith("--"))
    body = _text(name)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {shared},\n{body.lstrip()[5:]}"
    return f"WITH {shared}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in QUERIES}
