"""Drop lines that recur across documents, with an incremental store of line hashes.

The store keeps sorted runs in levels: each batch of documents adds a run, and a level that
is full is merged into one run of the next. Batches come with falling document ids, so a key
that a merge anti-join with the runs finds to be new belongs to the largest document that
holds it; all its other lines go once the key is in enough documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.scratch import free_name, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A to Z in lower case."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, CAPITALS, CAPITALS.lower()))


class LineRuns:
    """Levelled runs of (line_hash, line_check, docs, owner), each written once and sorted by key."""

    def __init__(self, spark: SparkSession, fan_out: int = 2):
        self.spark, self.fan_out = spark, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self, runs: list[DataFrame] | None = None) -> DataFrame | None:
        """Each key once, with the number of its documents and the largest of them."""
        rows = None
        for run in runs if runs is not None else [r for level in self.levels for r in level]:
            rows = run if rows is None else rows.unionByName(run)
        return None if rows is None else rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("owner").alias("owner"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc, line_hash, line_check) whose documents all have smaller ids than those before."""
        own = lines.select(*KEY, "doc").distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("owner"))
        known = self.merged()
        if known is not None:
            known = known.select(*KEY).hint("merge")
            again = own.join(known, KEY, "left_semi").withColumn("owner", F.lit(None).cast("long"))
            own = own.join(known, KEY, "left_anti").unionByName(again)
        self._put(own, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(self.spark, run.sortWithinPartitions(*KEY), f"lines-{level}"))
        if len(self.levels[level]) > self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._put(self.merged(full), level + 1)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 3, last_copy: str | None = None
) -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated lines, and with ``n_lines`` and ``n_dropped``.

    Lines whose key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents are kept only in the largest doc_id that holds it. The other lines stay, joined
    by line breaks. A null text is an empty line. Rows with the same doc_id count as one
    document; a null doc_id is below all others. ``n_lines`` (before dropping) and
    ``n_dropped`` replace columns of these names. A name given as ``last_copy`` adds a column
    that is true for documents that hold the kept copy of a repeated line.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(doc.alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keyed = lines.select("doc", "text_hash", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    keyed = stored(spark, keyed.select("doc", "text_hash", "at", F.xxhash64("key").alias(KEY[0]), F.hash("key").alias(KEY[1])), "lines")

    cuts = keyed.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs, above = LineRuns(spark), None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        batch = keyed if above is None else keyed.where(F.col("doc") <= above)
        runs.add(batch if cut is None else batch.where(F.col("doc") > cut))
        above = cut

    repeated = runs.merged().where(F.col("docs") >= min_docs)
    found, goes = keyed.join(repeated, KEY), F.col("doc") < F.col("owner")
    at_doc, at_text, gone, owns = (free_name(docs, name) for name in ("doc", "text_hash", "dropped", "owns"))
    by_text = found.groupBy(F.col("doc").alias(at_doc), F.col("text_hash").alias(at_text))
    dropped = by_text.agg(F.collect_set(F.when(goes, F.col("at"))).alias(gone), F.max(~goes).alias(owns))
    if last_copy is None:
        dropped = dropped.where(F.size(gone) > 0)
    dropped = dropped.hint("shuffle_hash")

    split = F.split(text, "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains(gone, i)), "\n")
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped", last_copy)]
    joined = docs.select(*others, doc.alias(at_doc), F.xxhash64(text).alias(at_text)).join(dropped, [at_doc, at_text], "left")
    return joined.select(
        *[F.when(F.col(gone).isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in others],
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(gone), F.lit(0)).cast("long").alias("n_dropped"),
        *([] if last_copy is None else [F.coalesce(owns, F.lit(False)).alias(last_copy)]),
    )
