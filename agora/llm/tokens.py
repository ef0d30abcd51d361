"""Whole texts to token ids with a ``tokenizers`` vocabulary file, each distinct piece of text encoded once.

A byte-level vocabulary of this kind never joins tokens over the start of a run of white
space, nor over the last blank or line break before a word. So a text falls into short
chunks that can be encoded on their own, and a cache of bounded size serves the frequent
ones. Texts with other white space are cut by the vocabulary's own split pattern.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import regex

#: How the vocabulary parts a text before merging bytes.
SPLIT_PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Entries after which a worker's cache starts anew.
CACHE_ENTRIES = 600_000
#: Punctuation that is a piece of its own after a word and before white space.
MARKS = frozenset(".,;:!?")
#: Name of the vocabulary file in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_bytes(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> bytes:
    """The vocabulary file, read where the job starts; executors get its content, not its path."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class _Chunks(dict):
    """Chunk of text to its ids as 16- or 32-bit integers.

    A key that starts with a line break stands for itself, any other for a blank and itself.
    A chunk that can't be encoded alone raises KeyError.
    """

    def __init__(self, pieces: _Pieces):
        self.pieces = pieces

    def __missing__(self, key: str) -> bytes:
        body = key[1:] if key[:1] == "\n" else key
        mark = body[-1:] if body[-1:] in MARKS else ""
        if (body[:-1] if mark else body).isalpha():  # most chunks are a word, perhaps with a mark after it
            if mark:
                ids = self[key[:-1]] + self.pieces[mark]
            else:
                ids = self.pieces.encode(" " + key) if body is key else self.pieces["\n"] + self.pieces.encode(body)
        elif not body or body[0].isspace() or body[-1].isspace():
            raise KeyError(key)
        else:
            ids = self.pieces.joined(key if key[0] == "\n" else " " + key)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[key] = ids
        return ids


class _Pieces(dict):
    """Match of the split pattern to its ids."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_buffer(content)
        self.model = tokenizer.model
        self.code = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The model sees a character for each byte; these characters encode to all bytes that UTF-8 has.
        every = [*map(chr, range(0x800)), *(chr(0x1000 * i + 0x800) for i in range(13)), "\ue000", "\uf000", *(chr(0x10000 + 0x30000 * i) for i in range(6))]
        self.table = {}
        for text in every:
            self.table.update(zip(text.encode(), "".join(x for x, _ in level.pre_tokenize_str(text))))

    def encode(self, piece: str) -> bytes:
        shown = (piece if piece.isascii() else piece.encode().decode("latin-1")).translate(self.table)
        return array(self.code, [t.id for t in self.model.tokenize(shown)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= CACHE_ENTRIES // 4:
            self.clear()
        self[piece] = ids
        return ids

    def joined(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, SPLIT_PATTERN.findall(text)))


class TextEncoder:
    """Encodes whole texts; strings of special tokens are ordinary text."""

    _loaded: dict[int, TextEncoder] = {}

    def __init__(self, content: bytes):
        self.pieces = _Pieces(content)
        self.chunks = _Chunks(self.pieces)
        self.dtype = self.pieces.dtype

    @classmethod
    def load(cls, content: bytes) -> TextEncoder:
        """One encoder per worker process and vocabulary, so that later tasks find its cache filled."""
        key = hash(content)
        if key not in cls._loaded:
            cls._loaded[key] = cls(content)
        return cls._loaded[key]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as packed integers of ``dtype``; none for a null or empty text."""
        if not text:
            return b""
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            head = self.pieces.joined(first) if first and not first[-1].isspace() else None
            if head is not None:
                return head + b"".join(map(self.chunks.__getitem__, rest))
        except KeyError:
            pass
        return self.pieces.joined(text)
