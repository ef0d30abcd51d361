"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from agora.operators.versions import newest_per_key
from agora.schemas import CHANGE_LOGS, TABLES, TableSpec
from agora.session import configure


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, spec: TableSpec | str) -> DataFrame:
    """Read one source table with its explicit schema (never inferred)."""
    spec = TABLES[spec] if isinstance(spec, str) else spec
    return spark.read.schema(spec.source_schema).parquet(table_path(source_dir, spec.name))


class SourceSet:
    """The eight source tables under one folder, with their current state.

    ``log(name)`` is the change log as stored (every captured version, repeats included);
    ``current(name)`` is the newest version per key. Both are lazy DataFrames.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self._logs: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}

    def log(self, name: str) -> DataFrame:
        if name not in self._logs:
            self._logs[name] = read_table(self.spark, self.source_dir, name)
        return self._logs[name]

    def current(self, name: str) -> DataFrame:
        """Newest version per key; ``category_translation`` is returned as stored."""
        if name not in self._current:
            spec = TABLES[name]
            df = self.log(name)
            if spec.change_log:
                df = newest_per_key(df, spec.key)
            self._current[name] = df
        return self._current[name]

    @cached_property
    def translation(self) -> DataFrame:
        return self.log("category_translation")

    @property
    def change_logs(self) -> dict[str, DataFrame]:
        return {name: self.log(name) for name in CHANGE_LOGS}
