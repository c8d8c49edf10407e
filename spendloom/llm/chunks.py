"""Encoding texts chunk by chunk, each distinct chunk once per task.

Byte-level tokenizers split a text by a pattern and encode each match by
itself.  White space always ends a match, and only a single space starts one,
so a text can be cut into chunks (a run of other characters with one space
before it, or white space) that are encoded independently.  A match also ends
between a letter or digit and a punctuation mark, apart from apostrophes, so
words are chunks without the marks after them.  Most chunks repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np

# Unicode's White_Space, which the tokenizers' patterns mean by \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = "0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481"  # letters and digits in every version of Unicode
MARKS = r"!-&(-/:-@\[-`{-~"
CHUNK = re.compile(f" ?[{WORD}]++(?=[{SPACE}{MARKS}]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
RUN_CHARS = 2_000_000
AT_ONCE = 10_000  # chunks that a tokenizer gets at a time


def runs(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about RUN_CHARS, each with its first text's place.  Null counts as empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        if run and size + len(text or "") > RUN_CHARS:
            yield start, run
            start, size, run = i, 0, []
        run.append(text or "")
        size += len(run[-1])
    if run:
        yield start, run


class ChunkEncoder:
    """Encodes texts with ``encode``, which gives the ids of each of a list of chunks; keeps up to ``keep`` chunks."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], keep: int = 400_000):
        self.encode, self.keep = encode, keep
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        if len(self.index) > self.keep:
            self.clear()
        chunks = [CHUNK.findall(t) for t in texts]
        new = list(set(chain.from_iterable(chunks)) - self.index.keys())
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            sizes, parts = [], []
            for at in range(0, len(new), AT_ONCE):
                found = self.encode(new[at : at + AT_ONCE])
                sizes += map(len, found)
                parts.append(np.fromiter(chain.from_iterable(found), np.int32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
            self.ids = np.concatenate([self.ids, *parts])
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(chunks)), np.int64, sum(map(len, chunks)))
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[at] - (ends - sizes), sizes)]
        last = np.cumsum([len(own) for own in chunks])
        return ids, np.diff(np.append(0, ends)[last], prepend=0)
