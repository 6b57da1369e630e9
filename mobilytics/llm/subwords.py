"""Subword ids of whole texts from a public tokenizer file.

Tokenizers with a split pattern treat white space and the end of a word as borders, so the ids of
a text are those of its words in order. Each distinct word is encoded once and then looked up,
which costs a fraction of encoding running text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from mobilytics.llm.text import SPACE, TextBlock

MOST_WORDS = 1 << 19

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True  # not the apostrophe, which begins endings such as 's
_FEW_STOPS = np.zeros(256, bool)
_FEW_STOPS[list(b",.")] = True
_SPECIAL = b"<|"

_LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: Byte-level vocabularies write a byte as a character: itself if it is visible in Latin-1, else one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
AS_CHARACTER = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """A tokenizer whose ids for a text are the ids of its words, one after another.

    That holds for byte-level files that lower-case the text, drop white space, and split between
    letters, digits and other characters.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # ascending hashes of words; arrays take a fifth of a dict's memory
        self.begin, self.count, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str], lower: bool) -> None:
        words = [w.lower() for w in words] if lower else words
        plain = [lower and _LETTERS.fullmatch(w) is not None for w in words]
        others = iter(self.tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        merge = self.tokenizer.model.tokenize  # a word of letters needs no normalizing or splitting
        found = [[t.id for t in merge(w.encode().decode("latin-1").translate(AS_CHARACTER))] if p else next(others).ids for w, p in zip(words, plain)]
        count = np.array([len(x) for x in found], np.int32)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(count, dtype=np.int32) - count)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], self.ids.dtype)])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the bounds of each text in it."""
        lower = not any(_SPECIAL in t for t in texts)  # the names of special tokens are found as they are written
        block = TextBlock(texts, lower=lower)
        data = block.data
        inside = np.concatenate([[False], ~SPACE[data]])
        cut = inside[1:] != inside[:-1]
        before = _WORD[data[:-1]]
        before[1:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)  # Latin letters with accents
        cut[1:] |= (_STOP if lower else _FEW_STOPS)[data[1:]] & before  # a mark after a word begins a word of its own
        edges = np.flatnonzero(cut)
        starts = edges[inside[1:][edges]]
        ends = edges[np.searchsorted(edges, starts) + 1]
        if len(self.known) > MOST_WORDS:
            self._forget()
        distinct, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            bounds = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in bounds], lower)
        entry = np.searchsorted(self.known, distinct)[which]
        count = self.count[entry].astype(np.int64)
        after = np.cumsum(count)
        places = np.repeat(self.begin[entry] - after + count, count) + np.arange(after[-1] if len(after) else 0)
        text_words = np.searchsorted(starts, np.append(block.starts, len(data)))
        return self.ids[places].astype(np.uint32), np.concatenate([[0], after])[text_words]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by a Python worker for its later tasks."""
    return WordTokenizer(path)
