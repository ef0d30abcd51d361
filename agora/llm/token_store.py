"""Token ids of a corpus in ORC files, ordered by document id.

ORC stores the ids run-length encoded in stripes that tasks read independently. Row indexes
and Bloom filters on the document id let a look-up of single documents skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.batches import slices
from agora.llm.tokens import TextEncoder, vocabulary_bytes

STORED = "doc_id long, part int, before long, n_tokens int, ids array<int>"
#: Stripes of this size are the unit of parallel reads; the index has an entry for so many documents.
STRIPE_BYTES, INDEX_STRIDE = 32 << 20, 1000


def write_token_store(
    docs: DataFrame, path: str, end_id: int, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending order of document id.

    A null or empty text has the end id only. Rows without an id come first; rows that share
    an id stand side by side, ordered by text. Other columns are ignored.
    """
    vocabulary = vocabulary_bytes(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = TextEncoder.load(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4")
        for batch in slices(batches, "text"):
            ids = []
            for text in batch["text"].to_pylist():
                ids += np.frombuffer(encoder.encode(text), encoder.dtype), end
            counts = np.array([len(x) + 1 for x in ids[::2]], np.int64)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(before + ends - counts),
                    pa.array(counts.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.concatenate(ids, dtype=np.int32))),
                ],
                ["doc_id", "part", "before", "n_tokens", "ids"],
            )
            before += int(ends[-1])

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, STORED)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", INDEX_STRIDE)
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Rows of doc_id, start, n_tokens and ids; ``start`` counts the ids of all documents before.

    With ``doc_ids``, only stripes and row groups that may hold one of them are read.
    """
    stored = spark.read.schema(STORED).orc(path)
    # One row for each part written, so neither the window nor the broadcast grows with the documents.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    if doc_ids is not None:
        stored = stored.where(F.col("doc_id").isin(doc_ids))
    return stored.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            offsets = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
