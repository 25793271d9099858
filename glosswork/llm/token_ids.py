"""Token ids of many texts with a public tokenizer file."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

#: Words whose ids a task remembers; beyond that it starts afresh.
MEMORY_WORDS = 1_000_000


def read_tokenizer(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default of ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class TokenIds:
    """Encodes texts without special tokens.

    If the tokenizer drops white space and never joins what stands around it, a
    text's ids are those of its words one after the other. Each different word
    is then encoded once, which saves most of the work on any larger text.
    Other tokenizers encode whole texts.
    """

    def __init__(self, contents: str, memory_words: int = MEMORY_WORDS):
        from tokenizers import Tokenizer

        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(contents)
        self.memory_words = memory_words
        one = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        self.by_word = not one(" \t\n\v\f\r ") and one("a b\n.\t,") == one("a") + one("b") + one(".") + one(",")
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the words that were met for the first time."""
        new = self.known.new
        if not new:
            return
        found = self.tokenizer.encode([w.decode() for w in new], is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(1, len(new) + 1))
        self.first = np.concatenate([self.first, self.first[-1] + ends])
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        self.known.new = []

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each UTF-8 text as unsigned 32-bit numbers; none for null."""
        if not self.by_word:
            found = self.tokenizer.encode_batch([(t or b"").decode() for t in texts], add_special_tokens=False)
            return [np.array(e.ids, np.uint32) for e in found]
        if len(self.known) > self.memory_words:
            self._forget()
        words = [t.split() if t else [] for t in texts]
        ends = np.cumsum([len(w) for w in words])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, ends[-1] if len(ends) else 0)
        self._learn()
        lengths = self.first[at + 1] - self.first[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.first[at] - upto[:-1], lengths)]
        return np.split(ids, upto[ends[:-1]]) if texts else []


class _Numbers(dict):
    """Numbers words in the order they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n
