"""agora: a PySpark warehouse for marketplace data that keeps changing after it is loaded.

The package turns keyed change logs (one row per captured version of a source row) into
retry-safe raw tables, customer address history, a star schema, data-quality checks,
reconciliation reports and a library of sales, delivery, review and seller metrics.
Every computation is a function from DataFrames to a DataFrame, so Catalyst sees the
whole plan; ``agora.jobs`` wires them to Parquet inputs for scheduled use.
"""

__version__ = "0.1.0"
