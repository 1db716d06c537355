"""orderflow: order-event processing on Apache Spark.

Raw order events (landed CSV files or an already typed raw table) are
standardized, validated, quarantined, deduplicated, turned into a change log,
folded into a latest-state table and published as daily sales and audit
tables, in batch or as Structured Streaming jobs.

Layout:

* ``sources``   -- readers for the raw tables and the CSV landing folder
* ``functions`` -- reusable column expressions (parsing, blank tests, money)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- the jobs and reports built from the operators
* ``streaming`` -- the streaming forms of the jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
