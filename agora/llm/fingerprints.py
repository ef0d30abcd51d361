"""Fingerprints of texts from prefix hashes: equal spans, common extensions, and likeness.

A prefix array holds the polynomial hash of every beginning of a text. The hash of any span
follows from two of its entries, so spans compare without their characters, and a binary
search finds how far two texts agree from given positions on. The fingerprint keeps the
smallest hashes among all spans of one width, so its size has a bound for texts of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.batches import mix

#: Two primes below 2**31, each with a base: products of residues fit in 64 bits.
FIELDS = ((2147483647, 911382323), (2147483629, 972663749))
#: Characters of a hashed span: the first of these of which a text holds two.
WIDTHS = (24, 12, 6, 3, 1)
#: Span hashes in a fingerprint.
KEPT = 64
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, same_start long"
)

_tables: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each field the first n or more powers of the base, and of its inverse."""
    if not _tables or len(_tables[0][0]) < n:
        size, tables = 1 << max(12, n.bit_length()), []
        for prime, base in FIELDS:
            pair = []
            for factor in (base, pow(base, -1, prime)):
                table = np.ones(1, np.uint64)
                while len(table) < size:  # the next half is the first times the power in between
                    table = np.concatenate([table, table * np.uint64(pow(factor, len(table), prime)) % np.uint64(prime)])
                pair.append(table)
            tables.append(tuple(pair))
        _tables[:] = tables
    return _tables


class PrefixHashes:
    """The prefix arrays of one text, over its code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n, self.sums = len(points), []
        for (prime, _), (power, _) in zip(FIELDS, _powers(self.n + 1)):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(points * power[: self.n] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of the characters from start to before end; equal spans have equal hashes wherever they stand."""
        return tuple(
            (int(sums[end]) - int(sums[start])) * int(inverse[start]) % prime
            for (prime, _), (_, inverse), sums in zip(FIELDS, _powers(self.n + 1), self.sums)
        )

    def all_spans(self, width: int) -> np.ndarray:
        """Scrambled 32-bit hashes of all spans of one width."""
        n, out = self.n - width + 1, np.uint64(width)
        for (prime, _), (_, inverse), sums in zip(FIELDS, _powers(self.n + 1), self.sums):
            residue = (sums[width:] + np.uint64(prime) - sums[:n]) % np.uint64(prime) * inverse[:n] % np.uint64(prime)
            out = out * np.uint64(1 << 31) + residue
        out.sort()
        new = np.append(True, out[1:] != out[:-1])
        if not new.all():  # the second, third, ... occurrence of a span counts as a span of its own
            at = np.arange(n)
            out += mix((at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))
        return (mix(out) >> np.uint64(32)).astype(np.uint32)


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters agree from i on in one text and from j on in the other."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i + low, i + middle) == b.span(j + low, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def span_width(n: int) -> int:
    """Characters of a span in a text of n characters."""
    return next(w for w in WIDTHS if 2 * w <= n or w == 1)


def fingerprint(hashes: PrefixHashes, width: int | None = None) -> str:
    """Number of characters, hash of the whole text and the smallest distinct span hashes, in hexadecimal."""
    spans = np.zeros(0, np.uint32)
    if hashes.n:
        spans = hashes.all_spans(width or span_width(hashes.n))
        if len(spans) > 4 * KEPT:
            few = np.unique(spans[spans <= np.partition(spans, 2 * KEPT)[2 * KEPT]])
            spans = few if len(few) >= KEPT else spans
        spans = np.unique(spans)[:KEPT]
    whole = "".join(f"{x:08x}" for x in hashes.span(0, hashes.n))
    return f"{hashes.n:x}.{whole}.{spans.astype('>u4').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """From 0 to 1: the share of spans that two texts have in common, estimated from their fingerprints."""
    if a == b:
        return 1.0
    x, y = (set(f[i : i + 8] for i in range(f.rindex(".") + 1, len(f), 8)) for f in (a, b))
    union = sorted(x | y)
    if max(len(x), len(y)) == KEPT:
        union = union[:KEPT]  # only up to here both sides are known
    jaccard = sum(s in x and s in y for s in union) / max(1, len(union))
    return 2 * jaccard / (1 + jaccard)


def text_likeness(a: PrefixHashes, a_mark: str, b: PrefixHashes, b_mark: str) -> float:
    """Likeness of two texts with these fingerprints; if their spans differ in width, both are compared at the smaller one."""
    widths = span_width(a.n), span_width(b.n)
    if a.n and b.n and widths[0] != widths[1]:
        a_mark, b_mark = fingerprint(a, min(widths)), fingerprint(b, min(widths))
    return likeness(a_mark, b_mark)


def _rows(docs: Iterator[tuple[int | None, str, bool]]) -> Iterator[tuple]:
    """Result rows of documents in order; each is edited with the one after it."""
    before = None
    for doc_id, text, ahead in docs:
        hashes = PrefixHashes(text)
        mark = fingerprint(hashes)
        if before is not None:
            own_id, own, own_hashes, own_mark = before
            cut = len(own) // 4
            edited = own[: len(own) - cut] + text[:cut]
            edited_hashes = PrefixHashes(edited)
            edited_mark = fingerprint(edited_hashes)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            near = text_likeness(own_hashes, own_mark, edited_hashes, edited_mark), text_likeness(own_hashes, own_mark, hashes, mark)
            yield own_id, len(own), digest, own_mark, edited_mark, *near, common_extension(own_hashes, 0, edited_hashes, 0)
        before = doc_id, text, hashes, mark
        if ahead:
            break


def compare_with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and its edited text, and compare them.

    The edited text has its last quarter replaced by the first characters of the next document
    in ascending doc_id, the first following the last. ``near_edited`` and ``near_next`` are
    the likeness to the edited text and to the next document; ``same_start`` counts the
    characters before text and edited text differ. A null text is empty; null ids come first,
    and rows that share an id are ordered by text. Other columns are ignored.

    The texts are shuffled once, by ranges of doc_id. The first document of a range also goes
    to the range before, whose last document needs it.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)] or [1.0]
    least, cuts = rows.agg(F.min("key"), F.percentile_approx("key", shares, 100 * n)).first()
    if least is None:
        return spark.createDataFrame([], RESULT)
    reached = lambda bounds: F.size(F.filter(F.array(*(F.lit(b) for b in bounds)), lambda b: b <= F.col("key"))) - 1
    firsts = [least]
    if n > 1:  # cuts are rounded to doubles, so each range starts at the smallest id that it really has
        cuts = [least, *sorted({c for c in cuts if c > least})]
        firsts = sorted(r.first for r in rows.groupBy(reached(cuts).alias("part")).agg(F.min("key").alias("first")).collect())
    starts, part = F.array(*(F.lit(k) for k in firsts)), reached(firsts)
    place = lambda where, ahead: F.struct(where.cast("int").alias("part"), F.lit(ahead).alias("ahead"))
    first = F.array(place(part, False), place(F.pmod(part - 1, F.lit(len(firsts))), True))
    placed = rows.withColumn("place", F.explode(F.when(F.array_contains(starts, F.col("key")), first).otherwise(F.array(place(part, False)))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x.split()[0], {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[x.split()[1]]) for x in RESULT.split(", ")])
        found = []
        for row in _rows(x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns))):
            found.append(row)
            if len(found) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    ranges = placed.repartitionById(len(firsts), F.col("place.part")).sortWithinPartitions("place.ahead", "key", "text")
    return ranges.select(F.col("doc_id").cast("long"), "text", "place.ahead").mapInArrow(compare, RESULT)
