"""Intermediate tables, written to the shared checkpoint folder so that a lost executor costs a re-read only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.session import configure, work_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder on shared storage and read it back."""
    path = work_dir(configure(spark), purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(spark: SparkSession, df: DataFrame, purpose: str, column: str) -> DataFrame:
    """Like ``stored``, but dealt out by a hash of ``column``, so that grouping by it needs no shuffle.

    The table has a name in the catalog only until it is read back; its files stay.
    """
    path = work_dir(configure(spark), purpose)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
