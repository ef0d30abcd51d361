"""CSV export of the warehouse models and the typed import back.

Fields are rendered as text before writing: NULL as an empty field, booleans ``t``/``f``,
dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` with a fraction only when
non-zero, decimals with their scale. Texts holding a comma, quote or line break are quoted
with doubled quotes. The import reads every column as text and casts it to the declared
type, so a round trip is lossless except that an empty non-NULL text comes back NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from agora.operators.scalars import side_by_side

CSV_OPTIONS = {
    "header": "true", "quote": "\"", "escape": "\"", "multiLine": "true", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as its CSV text form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, "t").when(~c, "f")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv(models: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each model as ``out_dir/<model>/`` CSV files with a header line; returns the
    records written per model, counted by reading the files back."""
    spark = next(iter(models.values())).sparkSession
    written = []
    for name, df in models.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        as_text(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        n = read_text(spark, path, df.columns).count()
        written.append((name, n))
    return spark.createDataFrame(written, "model_name string, rows_written bigint")


def read_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported model back with its declared types."""
    raw = read_text(spark, path, [f.name for f in schema.fields])
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c == "t", True).when(c == "f", False)
        else:
            c = F.when(c != "", c).cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in one table and not the other, counting duplicates, as one number.

    Rows are compared by an MD5 of their full text (NULL written as a marker), counted per
    digest on each side and joined once, so the comparison is one shuffle per side.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns])
        return df.groupBy(F.md5(text).alias("_d")).agg(F.count(F.lit(1)).alias(name))

    j = counts(a, "_a").join(counts(b, "_b"), "_d", "full")
    return j.agg(
        F.coalesce(F.sum(F.abs(F.coalesce("_a", F.lit(0)) - F.coalesce("_b", F.lit(0)))), F.lit(0)).cast("long").alias("n")
    )


def round_trip_report(models: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Rows read back per model and rows that differ between original and import
    (counting duplicates, both directions)."""
    spark = next(iter(models.values())).sparkSession
    rows = []
    for name, df in models.items():
        back = import_csv(spark, f"{out_dir.rstrip('/')}/{name}", df.schema)
        read = back.agg(F.count(F.lit(1)).alias("rows_read"))
        diff = multiset_difference(df, back)
        rows.append(
            side_by_side(read, diff).select(
                F.lit(name).alias("model_name"), "rows_read", F.col("n").alias("mismatches")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
