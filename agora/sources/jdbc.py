"""Parallel reads of an operational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    partition_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    fetch_size: int = 5000,
    where: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read named columns of ``table`` in ``num_partitions`` parallel ranges of
    ``partition_column`` with a fixed fetch size.

    Only the named columns are selected, and ``where`` (for example an ``updated_at``
    window) is pushed into each range query, so the database does the filtering.
    """
    cols = ", ".join(columns)
    query = f"(SELECT {cols} FROM {table}{' WHERE ' + where if where else ''}) AS src"
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
