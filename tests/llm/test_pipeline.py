"""Stages of the corpus pipeline work together, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agora.llm.scratch import stored


def test_repeated_lines_survive_near_duplicate_removal(spark):
    """The last copy of a line stays, whether its document has a near copy with a smaller or a larger id."""
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    lines, (first, second, third) = [words(8) for _ in range(2)], [words(200) for _ in range(3)]
    rows = [(i, f"{words(30)}\n{lines[0]}\n{lines[1]}") for i in range(5)]
    rows += [(10, first), (11, f"{first}\n{lines[0]}"), (20, f"{second}\n{lines[1]}"), (21, second), (30, third), (31, f"{third} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates):
        docs = stage(spark, docs, "")
    assert docs.columns == ["doc_id", "text"]
    left = {r.doc_id: r.text.split("\n") for r in docs.collect()}
    assert [sum(line in text for text in left.values()) for line in lines] == [1, 1]
    assert sorted(left) == [0, 1, 2, 3, 4, 11, 20, 31]


CLASHES = ["score", "has_last_copy", "doc", "dropped", "text_hash", "owns", "n_lines", "n_dropped", "scored_text", "component_id", "holds", "shard", "block", "hashes"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with null ids and texts, repeated rows and columns named like those the stages add; some are insults."""
    draw, path = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    texts = [f"{words(30)} zorkish {words(30)}" if i % 3 == 0 else words(60) for i in range(300)]
    texts += [texts[1]] * 3 + [None, "", "word", words(9000)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)] + [(None, texts[2], "en", "web", 5), (None, None, None, None, None), (1, texts[1], "en", "web", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.lit("own").alias(c) for c in CLASHES]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_keeps_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in left if i is None or i % 3 or i >= 300}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, folder), "test")
        assert docs.columns[: len(columns)] == columns
        assert docs.where(" or ".join(f"{c} <> 'own'" for c in CLASHES)).count() == 0
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "toxicity":
            assert len(clean - left) <= 4 and len(left - clean) <= 10
    assert len(left & {1, 300, 301, 302}) == 1 and {None, 303, 304, 305, 306} <= left
    pieces = stored(spark, corpus_pipeline.pack(spark, docs, folder), "test")
    assert pieces.select("doc_id").distinct().count() == len(left)


def test_run_gives_packed_sequences(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("offset + length > 2048").count() == 0 < packed.count()


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_no_document_goes_without_labels_of_both_kinds(spark, folder, toxic, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.range(200 if toxic is not None else 0).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(toxic or 0).alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).count() == docs.count()
