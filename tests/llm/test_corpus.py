"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts.

The texts are invented for the tests; they include nulls, empty and blank texts, one very long
text, repeated rows, ties and columns whose names clash with those the operators add.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agora import session
from agora.llm import batches, byte_bpe, fingerprints, line_dedup, packing, sharding, shingle_join, token_counts, token_store, tokens, top_k, toxicity
from agora.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, part int, key string, ids string, shard string"
LINE = "This line of more than forty characters recurs in many of the documents"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdéñß", k=draw.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", "  \n\n ", "a", "it's 1²½ ok\t\t!\n\n\nend  ", "\U0001f600 x y  z"]
    for i in range(40):
        texts.append("\n".join(" ".join(draw.choices(words, k=12)) for _ in range(draw.randint(1, 9))) + (f"\n {LINE.upper()}\t" if i % 4 == 0 else ""))
    base = draw.choices(words, k=120)
    for i in range(12):  # near copies, each with a few changed words
        own = list(base)
        own[(i * 7) % 110] = f"new{i}"
        texts.append(" ".join(own))
    return [*texts, texts[10], texts[10], " ".join(draw.choices(words, k=30000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, "s", None, 1, 2, "k", "i", "h") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_the_library_on_odd_white_space(tokenizer):
    draw, encoder = random.Random(1), tokens.TextEncoder.load(tokens.vocabulary_bytes())
    for _ in range(3000):
        text = "".join(draw.choices(" \n\tab'sÉ1²\x1c\x85　,.<|endoftext|>", k=draw.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer(text), repr(text)


def test_token_store_round_trip(spark, docs, texts, tokenizer):
    path = work_dir(spark, "test-store")
    token_store.write_token_store(docs, path, end_id=2)
    found, start = {r.doc_id: r for r in token_store.with_checksums(token_store.read_token_store(spark, path)).collect()}, 0
    assert len(found) == len(texts)
    for i, text in texts.items():
        ids = [*tokenizer(text), 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert [(r.doc_id, r.start) for r in token_store.read_token_store(spark, path, [7]).collect()] == [(7, found[7].start)]


def test_packing_keeps_every_token_once(spark, docs, texts, tokenizer):
    pieces = packing.pack_documents(spark, docs, length=256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in texts.items():
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array([*tokenizer(text), 1], "<u4").tobytes()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert total <= 256 and total & (total - 1) == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_token_totals_follow_revisions_and_deletions(spark, docs, texts, tokenizer):
    totals = token_counts.TokenTotals(spark, work_dir(spark, "test-totals"))
    assert totals.commit("first", docs) and not totals.commit("first", docs)
    revised = spark.createDataFrame([(7, "one two", "yy", "s")], "doc_id long, text string, lang string, source string")
    assert totals.commit("second", revised, deleted=docs.where("doc_id = 8").select("doc_id"))
    found = {r.lang: (r.documents, r.tokens) for r in totals.totals().collect()}
    counts = collections.Counter(), collections.Counter()
    for i, text in (texts | {7: "one two"}).items():
        if i != 8:
            lang = "yy" if i == 7 else "xx" if i % 2 else None
            counts[0][lang] += 1
            counts[1][lang] += len(tokenizer(text))
    assert found == {k: (counts[0][k], counts[1][k]) for k in counts[0]}


@pytest.mark.parametrize("width, similarity", [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_similar_documents_equal_all_pairs(spark, docs, texts, width, similarity):
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= similarity * len(sets[i] | sets[j]) - 1e-9:
                least, most = sorted((group[i], group[j]))
                group = {k: least if g == most else g for k, g in group.items()}
    found = shingle_join.similar_documents(spark, docs, width, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


def test_repeated_lines_stay_in_the_last_document(spark, docs, texts):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark, docs).collect()}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in found.values()) >= 9


def test_fingerprints_and_edited_texts(spark, docs, texts):
    found, values = {r.doc_id: r for r in fingerprints.compare_with_next(spark, docs).collect()}, [t or "" for t in texts.values()]
    for i, text in enumerate(values):
        after, cut = values[(i + 1) % len(values)], len(text) // 4
        edited, row = text[: len(text) - cut] + after[:cut], found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.same_start == len(os.path.commonprefix([text, edited]))
        assert 0 <= row.near_next <= 1 and (row.near_edited > 0.5 or len(text) < 50)
    assert found[10].fingerprint == found[len(values) - 2].fingerprint != found[11].fingerprint


def test_texts_on_both_sides_of_a_span_width_are_alike(spark):
    text = "A short text that has just about fifty characters."
    docs = spark.createDataFrame([(0, text), (1, text[:47]), (2, text), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.compare_with_next(spark, docs).collect()}
    assert found[0].near_next > 0.9 and found[1].near_next > 0.9 and found[2].near_edited > 0.7 and found[2].near_next == 0


def test_fingerprints_of_documents_with_large_ids(spark):
    draw = random.Random(2)
    ids = sorted(draw.getrandbits(64) - (1 << 63) for _ in range(200)) + [(1 << 63) - 1]
    docs = spark.createDataFrame([(k, f"text {i} " * 9) for i, k in enumerate(ids)], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.compare_with_next(spark, docs).collect()}
    assert sorted(found) == ids
    for i, k in enumerate(ids):
        text, after = f"text {i} " * 9, f"text {(i + 1) % len(ids)} " * 9
        assert found[k].edited_sha256 == hashlib.sha256((text[: len(text) - len(text) // 4] + after[: len(text) // 4]).encode()).hexdigest()


def test_byte_bpe_equals_the_library_and_decodes(spark, docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    table = {token: i for i, token in byte_bpe.token_bytes(ranks).items()}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    encoded = byte_bpe.encode_documents(spark, docs, ranks)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    decoded = {r.doc_id: r.decoded_sha256 for r in byte_bpe.digests(encoded, ranks).collect()}
    assert decoded == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_top_k_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-2, 3, 4).astype(float).tolist()) for i in range(400)] + [(400, None), (401, [1.0, float("nan"), 0.0, 0.0]), (402, [1.0, None, 0.0, 0.0])]
    vectors = top_k.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", scale=1)
    found = collections.defaultdict(list)
    for r in top_k.top_k(spark, vectors.where("id % 20 = 0"), vectors, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    good = {i: np.array(v) for i, v in rows[:400]}
    for q in range(0, 400, 20):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:20]
        assert found[q] == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_toxicity_on_held_out_texts():
    draw = random.Random(2)
    plain = ["".join(draw.choices("abdefgilmnorst", k=5)) for _ in range(400)]
    texts, labels = [], []
    for i in range(900):  # made-up insults mark the toxic texts
        words = draw.choices(plain, k=draw.randint(5, 90))
        if i % 3 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(["zork", "quux"]) + draw.choice(["", "ish", "ling"]))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    network = toxicity.train(texts[:600], labels[:600])
    windows, scores = toxicity.Windows(pa.array([*texts[600:], "", None])), np.zeros(302)
    np.maximum.at(scores, windows.text, network.scores(windows))
    right = (scores[:300] >= toxicity.THRESHOLD) == np.array(labels[600:], bool)
    assert right.mean() > 0.95 and scores[-2:].tolist() == [0, 0]


def test_shards_are_even_and_stable(spark, docs):
    shards = [f"s{i}" for i in range(20)]
    table = sharding.lookup_table(shards, 5003)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.lookup_table(shards[:-1], 5003)
    assert np.mean([a == b for a, b in zip(table, fewer)]) > 0.85
    placed = sharding.place(spark, docs, F.col("doc_id"), shards)
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    for result in (
        packing.pack_documents(spark, none), line_dedup.drop_repeated_lines(spark, none), fingerprints.compare_with_next(spark, none),
        shingle_join.similar_documents(spark, none), byte_bpe.encode_documents(spark, none, byte_bpe.read_ranks()),
    ):
        assert result.count() == 0


def test_a_large_family_of_near_copies_is_joined_by_few_links(spark, monkeypatch):
    """Small searches make one family large, so that copies of its first text are joined without comparing them."""
    monkeypatch.setattr(shingle_join, "SEARCH_SHINGLES", 20000)
    draw, links = random.Random(8), []
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(1200):
        own = list(base)
        own[draw.randrange(150)] = f"own{i}"
        rows.append((i, " ".join(own if i % 40 else [*own[:70], *(f"other{i}x{j}" for j in range(60))])))
    components = shingle_join.connected_components
    monkeypatch.setattr(shingle_join, "connected_components", lambda spark, edges: links.append(edges.count()) or components(spark, edges))
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert links[-1] < 4000
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    assert found == dict(enumerate(group))


def test_unrelated_sets_share_no_rare_shingle():
    draw = np.random.default_rng(5)
    sizes = draw.integers(7, 41, 20000)
    hashes = draw.integers(1 << 63, size=sizes.sum()).astype(np.uint64)
    assert not len(shingle_join.rarest(hashes, sizes, np.ones(len(hashes), np.uint8), shingle_join.Fraction(4, 5)))


def test_shard_by_a_column_named_shard(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "shard string, shard_slot int")
    assert sharding.place(spark, rows, F.col("shard"), ["x", "y"]).count() == 3


def test_working_memory_of_shingles_is_bounded():
    texts = pa.RecordBatch.from_arrays([pa.array([f"some words of text {i} " * 100 for i in range(4000)])], ["text"])
    tracemalloc.start()
    for batch in batches.slices([texts], "text"):
        batches.shingle_sets(batch["text"], 5)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 100 << 20


def test_arrow_batches_of_long_texts_are_small(spark):
    session.configure(spark)
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    texts = spark.range(0, 8000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    assert max(r.size for r in texts.mapInArrow(sizes, "size long").collect()) < 10 << 20
