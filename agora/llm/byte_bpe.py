"""Byte-level BPE over a whole corpus, each distinct word encoded once.

Blocks of documents are written as positions in the block's own list of distinct words. The
lists are dealt out by a hash of the word, so each word of the corpus meets all its copies in
one task, is encoded there once, and its ids go back to the blocks that asked. There the
documents' ids are put together by position. A frequent word costs one entry per block,
however many documents hold it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.batches import slices
from agora.llm.scratch import stored_in_buckets

#: How texts are split; each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Name of the file of ranks in the tokenizer folder.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text in a block, except where one document is longer.
BLOCK_BYTES = 16 << 20
BLOCKS = "block long, doc_ids array<long>, codes binary, bucket int, word_codes binary, words binary"


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS) -> bytes:
    """The file of ranks, read where the job starts; executors get its content, not its path."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """The token-byte table: the bytes of each id."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


def _squeeze(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their lowest bytes first, then the next ones, and so on."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return planes.T.copy().view("<u4").ravel()


class _Codes(dict):
    """Word to its position in the list of distinct words."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def _blocks(buckets: int):
    """Rows with the documents of a block as codes, and rows with its distinct words by bucket."""
    split = regex.compile(PATTERN).findall

    def word_rows(block: int, codes: _Codes) -> Iterator[tuple]:
        words = [word.encode() for word in codes]
        bucket = np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets), side="right")
        for b, some in enumerate(np.split(order, ends[:-1])):
            if len(some):
                own = [words[i] for i in some]
                lengths = np.fromiter(map(len, own), np.uint32, len(own))
                packed = zstandard.ZstdCompressor(level=3).compress(b"".join(own))
                yield block, None, None, b, _squeeze(np.stack([np.diff(some, prepend=0), lengths])), packed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("codes", pa.binary()), ("bucket", pa.int32()), ("word_codes", pa.binary()), ("words", pa.binary())])
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        block, codes, size = TaskContext.get().partitionId() << 32, _Codes(), 0
        for batch in slices(batches, "text"):
            if size and size + batch.nbytes > BLOCK_BYTES:
                yield as_batch(list(word_rows(block, codes)) or [(block, [], None, None, None, None)])
                block, codes, size = block + 1, _Codes(), 0
            size += batch.nbytes
            texts = [np.fromiter(map(codes.__getitem__, split(text or "")), np.uint32) for text in batch["text"].to_pylist()]
            packed = _squeeze(np.concatenate([np.array([len(t) for t in texts], np.uint32), *texts]))
            yield as_batch([(block, batch["doc_id"].to_pylist(), packed, None, None, None)])
        if codes:
            yield as_batch(list(word_rows(block, codes)))

    return run


def _encode_words(ranks: bytes):
    """The ids of a bucket's words, each encoded once, for every block that has them."""

    def run(requests: pa.Table) -> pa.Table:
        import tiktoken

        table = {token: rank for rank, token in token_bytes(ranks).items()}
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}
        answers = []
        for codes, words in zip(requests["word_codes"].to_pylist(), requests["words"].to_pylist()):
            steps, lengths = _expand(codes).reshape(2, -1)
            data, ends, ids = zstandard.ZstdDecompressor().decompress(words), np.cumsum(lengths, dtype=np.int64), []
            for start, end in zip((ends - lengths).tolist(), ends.tolist()):
                word = data[start:end]
                if word not in known:
                    known[word] = encode(word.decode())
                ids.append(known[word])
            sizes = np.fromiter(map(len, ids), np.uint32, len(ids))
            answers.append(_squeeze(np.concatenate([[len(ids)], steps, sizes, np.fromiter((i for x in ids for i in x), np.uint32)])))
        return pa.table({"block": requests["block"], "answer": pa.array(answers, pa.binary())})

    return run


def _assemble(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """The ids of a block's documents, by the position of their words."""
    codes, sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for answer in answers["answer"].to_pylist():
        numbers = _expand(answer)
        n = int(numbers[0])
        codes.append(np.cumsum(numbers[1 : n + 1], dtype=np.int64))
        sizes.append(numbers[n + 1 : 2 * n + 1].astype(np.int64))
        ids.append(numbers[2 * n + 1 :])
    codes, sizes, ids = map(np.concatenate, (codes, sizes, ids))
    data, ends = ids.astype("<u4").tobytes(), np.cumsum(sizes) * 4
    words = [b""] * len(codes)
    for code, start, end in zip(codes.tolist(), (ends - 4 * sizes).tolist(), ends.tolist()):
        words[code] = data[start:end]
    doc_ids, texts = [], []
    for own_ids, packed in zip(documents["doc_ids"].to_pylist(), documents["codes"].to_pylist()):
        numbers = _expand(packed)
        at = len(own_ids)
        for doc_id, n in zip(own_ids, numbers[:at].tolist()):
            doc_ids.append(doc_id)
            texts.append(b"".join(map(words.__getitem__, numbers[at : at + n].tolist())))
            at += n
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(texts, pa.binary())})


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: bytes) -> DataFrame:
    """The ids of every text of ``docs`` (doc_id, text) as little-endian 32-bit integers: doc_id, ids.

    Texts are split by ``PATTERN`` and have no special tokens. A null or empty text has no ids.
    Each row gives a row, also where doc_id is null or repeated; other columns are ignored.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_blocks(buckets), BLOCKS)
    blocks = stored_in_buckets(spark, blocks, "bpe-blocks", "block")  # codes are the bulk: they stay where they are
    requests = blocks.where(F.col("bucket").isNotNull()).select("bucket", "block", "word_codes", "words")
    answers = requests.groupBy("bucket").applyInArrow(_encode_words(ranks), "block long, answer binary")
    documents = blocks.where(F.col("codes").isNotNull()).select("block", "doc_ids", "codes")
    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_assemble, "doc_id long, ids binary")


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Decode the ids with the token-byte table and return digests of ids and of decoded bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        decoded = [table.get(i, b"") for i in range(max(table) + 1)]
        decimal = [str(i) for i in range(len(decoded))]
        for batch in batches:
            rows = []
            for packed in batch["ids"]:
                ids = np.frombuffer(packed.as_buffer(), "<u4").tolist()
                written, text = ",".join(map(decimal.__getitem__, ids)), b"".join(map(decoded.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(text).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
