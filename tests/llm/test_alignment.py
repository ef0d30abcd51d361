"""Token alignment against the two tokenizer libraries and a plain walk over both cuts.

The texts are made up for the tests; they include deliberately odd characters.
"""

from __future__ import annotations

import collections
import hashlib
import os

import pytest

from agora.llm import queries, token_alignment
from agora.llm.tokens import VOCABULARY

TEXTS = [
    None, "", " ", "a", "Plain words, then  two blanks.\n\nÉté à Zürich 1²½!", "<|endoftext|> and </s> are text <s>", "\U0001f600\U0001f600 日本語のテキスト", "▁under\tline",
    "\nfirst line", " leading blank", "trailing blank ", "unbelievably " * 3000,
] + ["The same sentence stands in many documents."] * 9


@pytest.fixture(scope="module")
def expected():
    """For each text: tokens of both kinds, linked pairs and groups, by walking from token to token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, VOCABULARY)), SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    a.encode_special_tokens = True
    byte_level = {c: x for x, c in token_alignment.TextEncoder(token_alignment.vocabulary_bytes()).pieces.table.items()}

    def align(text):
        if not text:
            return 0, 0, [], ""
        ids_a, ids_b, whole = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text), (" " + text).encode()
        own = [[(i, bytes(byte_level[c] for c in a.id_to_token(i))) for i in ids_a], []]
        for i in ids_b:
            piece = b.id_to_piece(i)
            own[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(x for _, x in side) != whole for side in own):
            return 0, 0, [], ""
        links, groups, group, i, j, end_i, end_j = [], [], ([], []), 0, 0, 0, 0
        while i < len(own[0]):
            links.append((own[0][i][0], own[1][j][0]))
            to_i, to_j = end_i + len(own[0][i][1]), end_j + len(own[1][j][1])
            if to_i <= to_j:
                group[0].append(own[0][i][0])
                i, end_i = i + 1, to_i
            if to_j <= to_i:
                group[1].append(own[1][j][0])
                j, end_j = j + 1, to_j
            if to_i == to_j:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = [], []
        return len(ids_a), len(ids_b), links, ";".join(groups)

    return align


def measures(texts, align):
    found = {i: align(text) for i, text in texts.items()}
    counts = collections.Counter(link for *_, links, _ in found.values() for link in links)
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        i: (n_a, n_b, groups.count("|"), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for i, (n_a, n_b, links, groups) in found.items()
    }


def test_alignment_equals_a_plain_walk(spark, expected):
    texts = dict(enumerate(TEXTS))
    rows = [(i, text, 1, "x", "y") for i, text in texts.items()] + [(None, "a", 1, "x", "y")]
    found = token_alignment.align_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, block int, digest string, groups string").repartition(4)).collect()
    wanted = measures(texts | {None: "a"}, expected)
    assert len(found) == len(rows)
    for doc_id, *own in found:
        assert tuple(own) == wanted[doc_id]
    assert sum(n_a > 0 for n_a, *_ in wanted.values()) > 12


def test_documents_of_the_sample(spark, tiny_dir, expected):
    found = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, tiny_dir).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()}
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    assert found == {i: (*own, digest(groups)) for i, (*own, groups) in measures(texts, expected).items()}


def test_no_documents(spark):
    assert token_alignment.align_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
