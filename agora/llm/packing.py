"""Pack documents into training sequences so that similar documents share a sequence.

Each document's token counts are hashed to a vector of three dimensions. Documents are
sorted by the place of that vector on a Hilbert curve, which keeps neighbours in space near
each other, and laid end to end into sequences along the curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.batches import mix, slices
from agora.llm.scratch import stored
from agora.llm.tokens import TextEncoder, vocabulary_bytes

#: Dimensions of a document's vector, and bits of each on the curve.
DIMENSIONS, BITS = 3, 16
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the turns of each sub-cube, from the largest down
        low = level - 1
        for axis in x:
            set_here = (axis & level) != 0
            swap = np.where(set_here, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(set_here, low, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    turn, level = np.zeros_like(x[0]), top
    while level > 1:
        turn ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> bit & 1
    return keys


def curve_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The curve key of each document, whose ids begin at ``starts``; no document may be empty."""
    counts = np.diff(np.append(starts, len(ids)))
    cells = np.empty((len(starts), DIMENSIONS), np.int64)
    for j in range(DIMENSIONS):
        weights = mix(np.arange(1 + (j << 32), (j << 32) + int(ids.max()) + 2, dtype=np.uint64)).astype(np.float64) / 2.0**63 - 1
        mean = np.add.reduceat(weights[ids], starts) / counts
        cells[:, j] = (0.5 + 0.5 * mean / (np.abs(mean) + 0.1)) * ((1 << BITS) - 1)
    return hilbert_keys(cells, BITS)


class _Sequences:
    """Lays documents end to end into sequences and gives the rows of their pieces."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id, self.open, self.filled = length, first_id, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            part = ids[at : at + self.length - self.filled]
            self.open.append((doc_id, at, part, len(ids)))
            self.filled += len(part)
            at += len(part)
            if self.filled == self.length:
                yield from self.close()

    def close(self) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in self.open:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.open, self.filled, self.next_id = [], 0, self.next_id + 1

    def finish(self) -> Iterator[tuple]:
        """Cut the last tokens into sequences whose lengths are powers of two: these need no padding."""
        rest, left = self.open, self.filled
        self.open = []
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            while room:
                doc_id, start, ids, total = rest.pop(0)
                self.open.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            yield from self.close()


def pack_documents(
    spark: SparkSession, docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of ``length`` tokens, a power of two.

    Returns a row for each piece of a document: the ids it holds (little-endian 32-bit), where
    it starts in its document, and its sequence and offset there. Each document ends with
    ``end_id``; a null or empty text is that id alone. Only the last sequences of a task are
    shorter, and their lengths are powers of two. Repeated rows are packed as often as they
    occur; other columns are ignored. A group of equal documents may span many tasks, as
    documents with the same key are ordered by id.
    """
    vocabulary = vocabulary_bytes(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(vocabulary)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in slices(batches, "text"):
            texts = [encoder.encode(text) + end for text in batch["text"].to_pylist()]
            starts = np.cumsum([0] + [len(x) for x in texts])[:-1] // encoder.dtype.itemsize
            keys = curve_keys(np.frombuffer(b"".join(texts), encoder.dtype), starts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys), pa.array(texts, pa.binary())], ["doc_id", "curve", "ids"])

    width = TextEncoder.load(vocabulary).dtype

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(length, TaskContext.get().partitionId() << 40)
        names = [x.split()[0] for x in PIECES.split(", ")]
        types = [pa.binary() if x.endswith("binary") else pa.int64() for x in PIECES.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                rows += sequences.add(doc_id, np.frombuffer(ids.as_buffer(), width).astype("<u4"))
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
        rows += sequences.finish()
        if rows:
            yield batch_of(rows)

    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, curve long, ids binary")
    along = stored(spark, encoded, "packing").repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return along.mapInArrow(pack, PIECES)
