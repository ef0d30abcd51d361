"""How two tokenizers cut the same texts: which tokens overlap, and which pairs do so most often.

Each distinct text of the corpus is encoded and aligned once, however many documents hold it;
its links count as often as it occurs. Totals of every linked pair of ids then go back to the
texts that have it, and the measures of a text go to all its documents.

The byte-level vocabulary encodes a blank and the text, as the other one adds a blank itself.
Where tokens of both end at the same byte, a group ends.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.batches import slices
from agora.llm.scratch import stored
from agora.llm.tokens import TextEncoder, vocabulary_bytes

#: Name of the second vocabulary in the tokenizer folder.
PIECES = "piece_bpe_32k.model"
#: Bytes of text aligned at once, and those that share a list of pairs; a longer text stands alone.
SLICE_BYTES, BLOCK_BYTES = 1 << 20, 8 << 20
ALIGNED = "block long, at int, pair long, links long, digest binary, n_a long, n_b long, n_groups long, n_links long, groups string, codes binary"
MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
#: What separates tokens within a group's half, the halves, and groups.
MARKS = b",", b"|", b";"


class Tokens:
    """Both vocabularies: texts to ids, and ids to bytes."""

    _loaded: dict[int, Tokens] = {}

    def __init__(self, first: bytes, second: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder, self.pieces = TextEncoder(first), SentencePieceProcessor(model_proto=second)
        model = self.encoder.pieces.model
        sizes = []
        while (token := model.id_to_token(len(sizes))) is not None:
            sizes.append(len(token))  # a character for each byte
        piece = self.pieces.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(len(self.pieces))]
        self.sizes_a, self.sizes_b = np.array(sizes), np.array([len(x) for x in self.bytes_b])
        self.written = [b"%d%s" % (i, mark) for i in range(max(len(sizes), len(self.bytes_b))) for mark in MARKS]

    @classmethod
    def load(cls, first: bytes, second: bytes) -> Tokens:
        """One pair of vocabularies per worker process, so that later tasks find its caches filled."""
        key = hash((first, second))
        if key not in cls._loaded:
            cls._loaded[key] = cls(first, second)
        return cls._loaded[key]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a blank and each text by both vocabularies; none where one of them does not give all bytes back."""
        first, second = [], []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            try:  # a chunk stands for a blank and itself
                packed = b"".join(map(self.encoder.chunks.__getitem__, text.replace("\n", " \n").split(" ")))
            except KeyError:
                packed = self.encoder.pieces.joined(" " + text)
            a, whole = np.frombuffer(packed, self.encoder.dtype), b" " + text.encode()
            # A byte-level vocabulary changes no byte; it could only leave one out.
            same = self.sizes_a[a].sum() == len(whole) and whole == b"".join(map(self.bytes_b.__getitem__, b))
            first.append(a if text and same else a[:0])
            second.append(np.array(b if text and same else [], np.int64))
        return first, second


class Alignment:
    """Links and groups of the tokens of some texts, all in one go."""

    def __init__(self, tokens: Tokens, texts: list[str]):
        first, second = tokens.encode(texts)
        self.n_a, self.n_b = (np.array([len(x) for x in ids], np.int64) for ids in (first, second))
        a, b = np.concatenate(first).astype(np.int64), np.concatenate(second)
        ends_a, ends_b = np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b])
        ends = np.zeros(ends_a[-1] + 1 if len(a) else 1, np.uint8)
        ends[ends_a] = 1
        ends[ends_b] |= 2
        cuts = np.flatnonzero(ends)
        kinds = ends[cuts]
        # Two tokens overlap in one stretch without a cut, and each stretch lies in one token of both.
        done_a, done_b, common = np.cumsum(kinds & 1, dtype=np.int64), np.cumsum(kinds >> 1, dtype=np.int64), kinds == 3
        self.pairs = a[done_a - (kinds & 1)] << 32 | b[done_b - (kinds >> 1)]
        last = np.cumsum(self.n_a)
        self.bounds = np.append(0, np.searchsorted(done_a, last, side="left") + 1)
        self.bounds[1:][last == 0] = 0
        groups = np.append(0, np.cumsum(common))
        self.n_groups = np.diff(groups[self.bounds])
        # In writing, a group has its tokens of the first kind, then those of the second.
        group_a, group_b = (groups[:-1][kinds & kind > 0] for kind in (1, 2))
        closed_a, closed_b = np.append(0, done_a[common]), np.append(0, done_b[common])
        self.entries = np.empty(len(a) + len(b), np.int64)
        self.entries[np.arange(len(a)) + closed_b[group_a]] = a * 3 + common[kinds & 1 > 0]
        self.entries[np.arange(len(b)) + closed_a[group_b + 1]] = b * 3 + 2 * common[kinds & 2 > 0]
        self.written = tokens.written

    def groups(self) -> Iterator[str]:
        """Each text's groups, as in ``12,7|340;5|9,81``."""
        ends = np.cumsum(self.n_a + self.n_b)
        for start, end in zip((ends - self.n_a - self.n_b).tolist(), ends.tolist()):
            yield b"".join(map(self.written.__getitem__, self.entries[start:end].tolist()))[:-1].decode()


def _align(first: bytes, second: bytes, write: Callable[[str], str]):
    """Rows with the measures of each text and its links as codes, and rows with the distinct pairs of a block."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split() for x in ALIGNED.split(", ")]

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[k], kinds[t]) if k in columns else pa.nulls(n, kinds[t]) for k, t in fields], [k for k, _ in fields])

    def finish(block: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        pairs, codes = np.unique(np.concatenate([x.pairs for x, *_ in held]), return_inverse=True)
        codes = codes.astype("<u4")
        weights = np.concatenate([np.repeat(copies.astype(float), np.diff(x.bounds)) for x, copies, *_ in held])
        links = np.bincount(codes, weights, len(pairs)).astype(np.int64)
        yield rows(len(pairs), block=np.full(len(pairs), block), at=np.arange(len(pairs)), pair=pairs, links=links)
        start, press = 0, zstandard.ZstdCompressor(level=1).compress
        for x, _, digests, groups in held:
            own = codes[start : (start := start + len(x.pairs))]
            packed = [press(own[i:j].tobytes()) for i, j in zip(x.bounds[:-1].tolist(), x.bounds[1:].tolist())]
            yield rows(len(packed), block=np.full(len(packed), block), digest=digests, n_a=x.n_a, n_b=x.n_b, n_groups=x.n_groups, n_links=np.diff(x.bounds), groups=groups, codes=packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block, held, size = Tokens.load(first, second), TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches, "text", SLICE_BYTES):
            if held and size + batch.nbytes > BLOCK_BYTES:
                yield from finish(block, held)
                block, held, size = block + 1, [], 0
            size += batch.nbytes
            found = Alignment(tokens, batch["text"].to_pylist())
            groups = [write(x) if n else "" for x, n in zip(found.groups(), found.n_a)]
            del found.entries  # as large as all the rest
            held.append((found, batch["copies"].to_numpy(), batch["digest"], groups))
        if held:
            yield from finish(block, held)

    return run


def _measure(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Look up the links of a block's texts in the totals of their pairs."""
    counts, best = np.zeros((2, len(totals)), np.int64)
    at = totals["at"].to_numpy()
    counts[at], best[at] = totals["total"].to_numpy(), totals["best"].to_numpy()
    open_up, n_best, count_sum = zstandard.ZstdDecompressor().decompress, [], []
    for packed in texts["codes"]:
        codes = np.frombuffer(open_up(packed.as_buffer()), "<u4")
        n_best.append(best[codes].sum())
        count_sum.append(counts[codes].sum())
    columns = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
    return pa.table({k: columns[k] if k in columns else texts[k] for k, _ in (x.split() for x in MEASURES.split(", "))})


def align_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, write: Callable[[str], str] = str) -> DataFrame:
    """Alignment of a byte-level (a) and a piece vocabulary (b) over ``docs`` (doc_id, text).

    Returns for each row doc_id; its tokens n_a and n_b; n_groups; n_links, the overlapping
    pairs of tokens; n_best, how many of these are the most frequent pair of their b id in the
    whole corpus (ties included); count_sum, the corpus-wide counts of its links added up; and
    groups, the ids of all groups as ``write`` returns them from ``12,7|340;5|9,81``.

    Texts that are null, empty, or not given back whole by both vocabularies have no tokens:
    zeros and an empty string. Strings of special tokens are ordinary text. Null and repeated
    doc_ids keep their rows; other columns are ignored.
    """
    first, second = vocabulary_bytes(tokenizer_dir), vocabulary_bytes(tokenizer_dir, PIECES)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    distinct = docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(spark, distinct.select("text", "copies", digest).mapInArrow(_align(first, second, write), ALIGNED), "token-alignment")

    pairs = aligned.where(F.col("pair").isNotNull()).select("block", "at", "pair", "links")
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    totals = pairs.join(totals, "pair").select(F.col("block").alias("block"), "at", "total", "best")

    texts = aligned.where(F.col("digest").isNotNull()).select("block", *[x.split()[0] for x in MEASURES.split(", ") if x.split()[0] in ALIGNED], "codes")
    measures = stored(spark, texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_measure, MEASURES), "alignment-measures")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return docs.select("doc_id", digest).join(measures, "digest", "left").select("doc_id", *numbers, F.coalesce("groups", F.lit("")).alias("groups"))
