"""Join documents whose sets of word shingles are alike, exactly, by T-occurrence search.

Two documents link when their sets reach a Jaccard similarity. The search runs in four steps:

1. Counts. Blocks of documents learn how many others have each of their shingles.
2. Grouping. Two linked sets share so many shingles that they share one among the rarest of
   both, however many passages they have in common with others. Documents that meet there,
   directly or over others, form a family.
3. Search. A family's inverted lists hold, for each shingle, the documents that have it. A
   document's partners occur on at least T of its lists. The short lists are merged and
   counted; the longest ones are only probed by binary search for what the merge has left.
4. Links give the components. A search returns as many as it takes to join its documents, not
   every pair, and documents with equal sets are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.batches import mix, shingle_sets, slices
from agora.llm.components import connected_components
from agora.llm.scratch import stored

#: Bytes of text in a block, and those whose shingles one task counts.
BLOCK_BYTES, COUNTED_BYTES = 16 << 20, 64 << 20
#: Shingles in one search.
SEARCH_SHINGLES = 3 << 20
#: A list is probed instead of merged by this rule's constant; larger values merge more lists.
SKIP_FACTOR = 0.02
GROUPED = "doc_id long, n_shingles long, set_a long, set_b long, other long, bucket int, rare binary, owners binary"


class _Block:
    """The documents of a block with their sets; of equal sets, the first one stands for all."""

    def __init__(self, texts: pa.Table, width: int):
        ids, sizes, whole, kept, seen = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)], [np.zeros(0, np.uint64)], set()
        owners, own_sizes = [], []
        for batch in slices(texts.to_batches(), "text"):
            hashes, offsets = shingle_sets(batch["text"], width)
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            for i in (0, 1):
                np.cumsum(mix(hashes + np.uint64(7 + i)), out=sums[i, 1:])
            whole.append((sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64))
            ids.append(batch["doc_id"].to_numpy())
            sizes.append(np.diff(offsets))
            for doc_id, size, key, start in zip(ids[-1].tolist(), sizes[-1].tolist(), whole[-1][0].tolist(), offsets.tolist()):
                if size and key not in seen:
                    seen.add(key)
                    kept.append(hashes[start : start + size])
                    owners.append(doc_id)
                    own_sizes.append(size)
        self.ids, self.sizes, self.whole = np.concatenate(ids), np.concatenate(sizes), np.concatenate(whole, axis=1)
        self.hashes, self.owners, self.own_sizes = np.concatenate(kept), np.array(owners, np.int64), np.array(own_sizes, np.int64)


def _cut(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of sorted hashes starts, and the end."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def _ask(width: int, buckets: int):
    """A block's distinct shingles and their number there, by bucket."""

    def run(texts: pa.Table) -> pa.Table:
        hashes, counts = np.unique(_Block(texts, width).hashes, return_counts=True)
        cuts = _cut(hashes, buckets)
        some = np.flatnonzero(np.diff(cuts))
        # A bucket tells shingles apart by 32 bits. A mix-up only makes one look less rare.
        keys, counts = (hashes & np.uint64(0xFFFFFFFF)).astype("<u4"), np.minimum(counts, 65535).astype("<u2")
        packed = [[x[cuts[i] : cuts[i + 1]].tobytes() for i in some] for x in (keys, counts)]
        return pa.table({"bucket": pa.array(some, pa.int32()), "asked": pa.array(np.full(len(some), texts["block"][0].as_py()), pa.int32()), "keys": pa.array(packed[0], pa.binary()), "counts": pa.array(packed[1], pa.binary())})

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """How frequent each shingle of a bucket is over all blocks: 1 if once, then in growing steps up to 255."""
    keys, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in asked[column]]) for column, kind in (("keys", "<u4"), ("counts", "<u2")))
    _, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, counts)
    total = np.where(total < 192, total, np.minimum(255, 192 + 2 * np.log2(total / 192))).astype(np.uint8)[place]
    ends = np.cumsum([len(x.as_buffer()) // 4 for x in asked["keys"]])
    return pa.table({"asked": asked["asked"], "bucket": asked["bucket"], "levels": pa.array([x.tobytes() for x in np.split(total, ends[:-1])], pa.binary())})


def rarest(hashes: np.ndarray, sizes: np.ndarray, levels: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Positions of so many of each set's rarest shingles that two linked sets have one of them in common.

    Sets lie one after the other, each in ascending order. All sets see the same order of
    shingles: by level, then by hash. Those that no other set has are left out.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(rows << 8 | levels, kind="stable")
    missing = sizes - -(-similarity.numerator * sizes // similarity.denominator)  # a partner lacks no more than these
    place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[(place <= missing[rows]) & (levels[order] > 1)]


def _group(width: int, similarity: Fraction, buckets: int, spread: int):
    """Each document's size and set hash, and its rarest shingles by bucket after documents of the block are linked."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts, width)
        found = [_rows(doc_id=block.ids, n_shingles=block.sizes, set_a=block.whole[0], set_b=block.whole[1])]
        if len(block.hashes):
            levels = b"".join(x for _, x in sorted(zip(answers["bucket"].to_pylist(), answers["levels"].to_pylist())))
            levels = np.frombuffer(levels, np.uint8)[np.unique(block.hashes, return_inverse=True)[1]]
            at = rarest(block.hashes, block.own_sizes, levels, similarity)
            found += _pass_on(block.hashes[at], np.repeat(block.owners, block.own_sizes)[at], spread)
        return pa.Table.from_batches(found)

    return run


def _rows(**columns: np.ndarray | list) -> pa.RecordBatch:
    """A batch of the GROUPED columns; those not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in GROUPED.split(", ")]
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[k], kinds[t]) if k in columns else pa.nulls(n, kinds[t]) for k, t in fields], [k for k, _ in fields])


def _star(shingles: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles with their smallest owner, and links of all other owners to it."""
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if len(shingles) else np.zeros(0, np.int64)
    least = np.minimum.reduceat(owners, starts) if len(starts) else owners
    hub = np.repeat(least, np.diff(np.append(starts, len(shingles))))
    linked = hub != owners
    pairs = np.unique(np.stack([owners[linked], hub[linked]]), axis=1)
    return shingles[starts], least, pairs[0], pairs[1]


def _pass_on(shingles: np.ndarray, owners: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    shingles, owners, doc, hub = _star(shingles, owners)
    if len(doc):
        yield _rows(doc_id=doc, other=hub)
    cuts = _cut(shingles, buckets)
    some = np.flatnonzero(np.diff(cuts))
    yield _rows(bucket=some, rare=[shingles[cuts[i] : cuts[i + 1]].tobytes() for i in some], owners=[owners[cuts[i] : cuts[i + 1]].tobytes() for i in some])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass documents and links on; link the owners of each shingle that meets here from several blocks."""
    shingles, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        packed = batch.filter(batch["bucket"].is_valid())
        shingles += [np.frombuffer(x.as_buffer(), np.uint64) for x in packed["rare"]]
        owners += [np.frombuffer(x.as_buffer(), np.int64) for x in packed["owners"]]
        yield batch.filter(batch["bucket"].is_null())
    _, _, doc, hub = _star(np.concatenate(shingles), np.concatenate(owners))
    yield _rows(doc_id=doc, other=hub)


def _roots(parents: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The group of each position; paths to it are shortened on the way."""
    up = parents[at]
    while len(up) and (parents[up] != up).any():
        up = parents[up]
    parents[at] = up
    return up


def t_occurrence(own: np.ndarray, own_offsets: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of an own set i and another set j that reach the similarity, enough to join all that do.

    Both collections hold sorted distinct hashes, parted by offsets. If they are the same
    array, only pairs with j < i are given. A set that other pairs join already is not looked at again.
    """
    same, up, down = own is hashes, similarity.numerator, similarity.denominator
    sizes = np.diff(offsets)
    order = np.argsort(hashes, kind="stable")  # within a list, sets stay in ascending order
    listed = np.repeat(np.arange(len(sizes)), sizes)[order]
    keys = hashes[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, ends = keys[starts], np.append(starts[1:], len(keys))
    place = np.searchsorted(keys, own)
    place[place == len(keys)] = 0
    known = keys[place] == own if len(keys) else np.zeros(len(own), bool)
    left, right, parents = [], [], np.arange(len(sizes) + (0 if same else len(own_offsets) - 1))
    for i, (a, b) in enumerate(zip(own_offsets[:-1].tolist(), own_offsets[1:].tolist())):
        n = b - a
        least = -(-up * n // down)  # a smaller partner must be contained that far, a larger one further
        lists = place[a:b][known[a:b]]
        lengths = ends[lists] - starts[lists]
        if len(lists) < least or not n or same and (lengths > 1).sum() < least:
            continue
        by_length = np.argsort(lengths, kind="stable")
        longest = int(lengths[by_length[-1]])
        skipped = min(int(least / (SKIP_FACTOR * math.log(longest + 1) + 1)), least - 1)
        merged, probed = by_length[: len(lists) - skipped], by_length[len(lists) - skipped :]
        runs = _ranges(starts[lists[merged]], lengths[merged])
        found = listed[runs]
        if same:
            found = found[found < i]
        found, counts = np.unique(found, return_counts=True)
        me = np.array([i if same else len(sizes) + i])
        enough = (counts >= least - skipped) & (_roots(parents, found) != _roots(parents, me))
        found, counts = found[enough], counts[enough]
        for left_over, at in zip(range(skipped, 0, -1), lists[probed].tolist()):
            if not len(found):
                break
            here = listed[starts[at] : ends[at]]
            where = np.searchsorted(here, found)
            counts += here[np.minimum(where, len(here) - 1)] == found
            enough = counts >= least - left_over + 1
            found, counts = found[enough], counts[enough]
        linked = found[counts * down >= up * (n + sizes[found] - counts)]
        groups, first = np.unique(_roots(parents, linked), return_index=True)
        linked, parents[groups] = linked[first], parents[me]
        left.append(np.full(len(linked), i))
        right.append(linked)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _members(width: int):
    """The set of each document of a family, as sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_sets(batch["text"], width)
            packed = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], packed], ["doc_id", "component", "hashes"])

    return run


def _near_hub(similarity: Fraction):
    """Whether each set reaches the similarity with the one its family starts from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for own, hub in zip(batch["hashes"], batch["hub"]):
                own, hub = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, hub))
                both = len(np.intersect1d(own, hub, assume_unique=True))
                near.append(both * similarity.denominator >= similarity.numerator * (len(own) + len(hub) - both))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], batch["hashes"], pa.array(near, pa.bool_())], ["doc_id", "component", "hashes", "near"])

    return run


def _search(similarity: Fraction):
    """Links within one search, or between its two sides."""

    def sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["hashes"]]
        return rows["doc_id"].to_numpy(), np.concatenate([np.zeros(0, np.uint64), *packed]), np.cumsum([0, *map(len, packed)])

    def run(members: pa.Table) -> pa.Table:
        first = members["side"].to_numpy() == 0
        ids, hashes, offsets = sets(members.filter(pa.array(first)))
        if first.all():
            i, j = t_occurrence(hashes, offsets, hashes, offsets, similarity)
            return pa.table({"a": ids[i], "b": ids[j]})
        others, *indexed = sets(members.filter(pa.array(~first)))
        i, j = t_occurrence(hashes, offsets, *indexed, similarity)
        return pa.table({"a": ids[i], "b": others[j]})

    return run


def _links(spark: SparkSession, members: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (a, b) that join all similar ``members`` (doc_id, component, hashes) of each family."""
    size = F.length("hashes") / 8
    volume = members.groupBy("component").agg(F.sum(size).alias("volume"), F.count("*").alias("members")).where("members > 1")
    # Small families share searches, filled one after the other.
    shelf = F.pmod(F.xxhash64("component"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    filled = F.sum("volume").over(Window.partitionBy("shelf").orderBy("component"))
    small = volume.where(F.col("volume") <= SEARCH_SHINGLES // 2).withColumn("shelf", shelf)
    small = small.select("component", F.concat_ws("-", F.lit("s"), "shelf", F.floor(filled / SEARCH_SHINGLES)).alias("search"))
    searches = members.join(small, "component").select("search", F.lit(0).alias("side"), "doc_id", "hashes")

    large = members.join(volume.where(F.col("volume") > SEARCH_SHINGLES // 2).select("component"), "component")
    # Most copies of a text are like the first one: that joins them, so they are not compared with each other.
    hubs = large.groupBy("component").agg(F.min_by("hashes", F.struct("doc_id", "hashes")).alias("hub"))
    large = stored(spark, large.join(hubs, "component").mapInArrow(_near_hub(similarity), "doc_id long, component long, hashes binary, near boolean"), "large-families")
    blocks = lambda near: F.ceil(F.sum(F.when(F.col("near") == near, size).otherwise(0)) / (SEARCH_SHINGLES // 2)).cast("int")
    blocks = large.groupBy("component").agg(blocks(True).alias("joined"), blocks(False).alias("left_over"))
    block = F.pmod(F.xxhash64("doc_id", "hashes"), F.when(F.col("near"), F.col("joined")).otherwise(F.col("left_over"))).cast("int")
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    task = lambda a, b, side: F.struct(F.concat_ws("-", "component", a, b).alias("search"), side.alias("side"))
    joined = F.transform(numbers("left_over"), lambda i: task(i, F.concat(F.lit("j"), F.col("block")), F.lit(1)))
    left_over = F.concat(
        F.transform(numbers("left_over"), lambda i: task(F.least("block", i), F.greatest("block", i), F.when(F.col("block") <= i, 0).otherwise(1))),
        F.transform(numbers("joined"), lambda i: task(F.col("block"), F.concat(F.lit("j"), i), F.lit(0))),
    )
    tasks = large.join(blocks, "component").withColumn("block", block)
    tasks = tasks.select(F.explode(F.when(F.col("near"), joined).otherwise(left_over)).alias("task"), "doc_id", "hashes").select("task.*", "doc_id", "hashes")
    found = searches.unionByName(tasks).groupBy("search").applyInArrow(_search(similarity), "a long, b long")
    return found.unionByName(large.where("near and doc_id > component").select(F.col("doc_id").alias("a"), F.col("component").alias("b")))


def similar_documents(spark: SparkSession, docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Components of ``docs`` (doc_id, text) linked by Jaccard similarity of their word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links. Words
    and shingles are those of ``batches.shingle_sets``. A document without words links with
    none. Rows with a null doc_id are left out; rows that share one are one document as far as
    links go. Other columns are ignored. Set sizes and links compare 64-bit hashes of shingles.
    """
    ratio, partitions = Fraction(similarity).limit_denominator(1000), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = max(partitions, -(-volume // BLOCK_BYTES)), max(partitions, -(-volume // COUNTED_BYTES))
    by_block = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    asked = by_block.groupBy("block").applyInArrow(_ask(width, buckets), "bucket int, asked int, keys binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "asked int, bucket int, levels binary")
    grouped = by_block.groupBy("block").cogroup(answers.groupBy("asked")).applyInArrow(_group(width, ratio, buckets, partitions), GROUPED)
    spread = F.coalesce("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(partitions)).cast("int"))
    grouped = stored(spark, grouped.repartitionById(partitions, spread).mapInArrow(_link, GROUPED), "shingle-groups")

    sizes = grouped.where(F.col("n_shingles").isNotNull()).select("doc_id", "n_shingles", "set_a", "set_b")
    equal = sizes.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    sizes = stored(spark, sizes.join(equal, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).alias("first")), "shingle-sizes")
    copies = sizes.where("first < doc_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    shared = grouped.where(F.col("other").isNotNull()).select(F.col("doc_id").alias("a"), F.col("other").alias("b"))
    families = connected_components(spark, shared.unionByName(copies)).withColumnRenamed("id", "doc_id")

    members = families.join(sizes.where("first = doc_id").select("doc_id").distinct(), "doc_id")
    several = members.groupBy("component").count().where("count > 1").select("component")
    members = stored(spark, texts.join(members.join(several, "component"), "doc_id").mapInArrow(_members(width), "doc_id long, component long, hashes binary"), "family-members")
    linked = connected_components(spark, _links(spark, members, ratio)).withColumnRenamed("id", "first")
    return sizes.join(linked, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
