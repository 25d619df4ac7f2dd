"""Texts of an Arrow batch as one array of word numbers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np

# Texts handled at a time; a longer text is handled alone.
BLOCK_BYTES = 1 << 22


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of up to ``limit`` bytes together, with the place of the first."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size > limit and i > begin:
            yield begin, [t or b"" for t in texts[begin:i]]
            begin, size = i, len(text or b"")
    if begin < len(texts):
        yield begin, [t or b"" for t in texts[begin:]]


class Numbered:
    """The words of some texts, one text after the other, with equal words as equal numbers."""

    def __init__(self, texts: list[bytes], words: Callable[[bytes], list[bytes]] = bytes.split):
        self.words = [words(t) for t in texts]
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        known: defaultdict[bytes, int] = defaultdict(count().__next__)
        every = chain.from_iterable(self.words)
        self.ids = np.fromiter(map(known.__getitem__, every), np.int64, int(self.lengths.sum()))
        self.vocabulary = list(known)
        self.text = np.repeat(np.arange(len(texts)), self.lengths)
