"""Jobs and reports built from the operators.

Every published query is a function ``(spark, base_dir) -> DataFrame`` where
``base_dir`` is the folder holding the input tables.
"""
