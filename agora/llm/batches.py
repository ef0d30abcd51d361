"""Arrow batches of texts: byte views, bounded slices, and words hashed without a Python loop.

Every function takes nulls as empty texts. Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: blank and the five control characters tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Texts handled at once, in bytes; it bounds the working memory of a task.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


#: One random-looking value per byte; upper-case ASCII letters share their lower-case value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
BYTE_CODES[65:91] = BYTE_CODES[97:123]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets that part them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose texts hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for positions below n."""
    global _powers
    if len(_powers[0]) < n:
        base = 0xD6E8FEB86659FD93
        both = (np.full(n, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
        tables = []
        for t in both:
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        if n > 4 * SLICE_BYTES:  # for one very long text: not kept
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 offsets that part the words of each text.

    ``separators`` says for each of the 256 bytes whether it lies between words.
    """
    inner = ~separators[data]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inner[cuts]
    last[cuts - 1] = inner[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class SpanHashes:
    """64-bit hashes of any spans of some bytes, blind to the case of ASCII letters."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * power[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64) * _ODD)


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes, and their n + 1 offsets.

    Words are runs of bytes other than ``SPACES``, with A to Z in lower case. A text with
    fewer words is one shingle; one without words has none.
    """
    data, offsets = byte_view(texts)
    starts, ends, bounds = word_spans(data, offsets, separator_table(SPACES))
    words = SpanHashes(data).of(starts, ends)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
    counts = np.diff(bounds)
    out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    to = np.zeros(len(out) + 1, np.int64)
    np.cumsum(out, out=to[1:])
    rows = np.repeat(np.arange(len(out)), out)
    at = np.arange(to[-1]) - to[rows] + bounds[rows]  # the first word of each shingle
    length = np.minimum(counts, width)[rows]
    hashes = length.astype(np.uint64)
    for j in range(width):
        fits = length > j
        hashes[fits] += words[at[fits] + j] * factors[j]
    hashes = mix(hashes)
    for i in range(len(out)):
        if out[i] > 1:
            hashes[to[i] : to[i + 1]].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[to[:-1][out > 0]] = True
    kept = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(new, out=kept[1:])
    return hashes[new], kept[to]
