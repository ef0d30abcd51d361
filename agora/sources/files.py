"""The eight CSV files of a source export, read into typed tables.

Texts keep line breaks, quotes, backslashes and white space; an empty field is NULL. Columns
are declared, and a header that names others is refused. A time that cannot be read becomes
NULL and its row stays, while an unreadable number is an error. Because texts hold line
breaks, one file is read by one task: a large export comes as a folder of files per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, StringType, TimestampNTZType

from agora.functions import pad_zip
from agora.schemas import TABLES, TableSpec
from agora.sources.csv_io import CSV_OPTIONS


def read_source_file(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """One table's file, or folder of files, with the table's business columns."""
    texts = StructType([StructField(name, StringType()) for name in spec.column_names])
    rows = spark.read.schema(texts).options(**CSV_OPTIONS, enforceSchema="false", mode="FAILFAST").csv(path)
    typed = []
    for field in spec.columns.fields:
        text = F.when(F.col(field.name) != "", F.col(field.name))
        is_time = isinstance(field.dataType, (TimestampNTZType, DateType))
        typed.append((text.try_cast(field.dataType) if is_time else text.cast(field.dataType)).alias(field.name))
    rows = rows.select(*typed)
    return rows.withColumn("zip_code_prefix", pad_zip("zip_code_prefix")) if "zip_code_prefix" in rows.columns else rows


def load_source_files(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """Write ``folder/<table>.csv`` of all eight tables as typed tables under ``out_dir`` and return them."""
    tables = {}
    for name, spec in TABLES.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        read_source_file(spark, f"{folder.rstrip('/')}/{name}.csv", spec).write.mode("errorifexists").parquet(path)
        tables[name] = spark.read.schema(spec.columns).parquet(path)
    return tables
