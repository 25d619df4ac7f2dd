"""Packing of tokenised documents into fixed-length training sequences.

Documents keep their order. Each partition is one stream of token ids, every
document closed by an end id, and dynamic programming chooses where to cut the
stream into windows: cuts at document ends are free, cuts at sentence ends and
elsewhere cost a penalty, and so does every position of padding. A window may
start at any cut at most a sequence length back, so the best predecessor is
kept in a monotone queue and each possible cut is handled once.

Results for odd rows: a NULL or empty text is a document of just the end id;
repeated rows are packed each; a document longer than a sequence spans several;
an empty table gives no pieces. Only the id and text columns are read.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import table

SEQUENCE_TOKENS = 1024
END_ID = 0
# Penalties in positions of padding: what a cut costs against leaving room.
SENTENCE_PENALTY = 2
INNER_PENALTY = 12
# Possible cuts inside sentences are this many tokens apart.
INNER_STEP = 32
# Tokens gathered before windows are chosen; bounds a task's memory.
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000

# How byte-level BPE splits a text before merging bytes into tokens.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Next to other white space, a space is not simply the start of the next word.
INNER_SPACE = re.compile(r" (?:\s|\Z)")

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class WordEncoder:
    """Token ids of texts as little-endian 32-bit values, with a cache of encoded words.

    The split pattern never joins characters across a single space between two
    visible characters, so a text's ids are those of its space-led words in a
    row, and most words have been seen before. Added tokens, such as a marker of
    a text's end, are no bytes to merge: texts are split at them first. They are
    read from the vocabulary's JSON file, which lies beside the ranks.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bpe = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )
        with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
            self.added = {t["content"]: t["id"] for t in json.load(vocabulary)["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None
        self.words: dict[str, bytes] = {}
        self.space_led = self._tokens(lambda token: token.startswith(b" "))
        self.sentence_end = self._tokens(lambda token: token[-1:] in b".!?\n")

    def _tokens(self, test: Callable[[bytes], bool]) -> np.ndarray:
        found = np.zeros(max([*self.ranks.values(), *self.added.values()]) + 1, dtype=bool)
        found[[rank for token, rank in self.ranks.items() if test(token)]] = True
        return found

    def _whole(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), dtype="<u4").tobytes()

    def _learn(self, missing: set[str]) -> None:
        """Encode new words together: each begins at the one token that starts with a space."""
        edged = {w for w in missing if w[:1].isspace() or w[-1:].isspace()}
        self.words.update((w, self._whole(" " + w)) for w in edged)
        plain = list(missing - edged)
        if plain:
            ids = np.array(self.bpe.encode_ordinary(" " + " ".join(plain)), dtype="<u4")
            starts = (4 * np.flatnonzero(self.space_led[ids])).tolist()
            data = ids.tobytes()
            ends = [*starts[1:], len(data)]
            self.words.update((w, data[a:b]) for w, a, b in zip(plain, starts, ends, strict=True))

    def encode(self, text: str) -> bytes:
        parts = self.at_added.split(text) if self.at_added else [text]
        if len(parts) == 1:
            return self._between(text)
        # Every other part is an added token.
        return b"".join(
            np.array([self.added[part]], dtype="<u4").tobytes() if i % 2 else self._between(part)
            for i, part in enumerate(parts)
        )

    def _between(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return self._whole(text)
        head, *parts = text.split(" ")
        found = list(map(self.words.get, parts))
        if None in found:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                found = [None] * len(parts)
            self._learn({p for p, f in zip(parts, found, strict=True) if f is None})
            found = map(self.words.__getitem__, parts)
        return self._whole(head) + b"".join(found)


@lru_cache(maxsize=1)
def word_encoder(ranks_path: str) -> WordEncoder:
    """The encoder of this process; later tasks find its words cached."""
    return WordEncoder(ranks_path)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """Cuts of least padding plus penalties; ``positions`` ascend from 0 to the stream's end.

    Neighbouring positions must be at most ``limit`` apart.
    """
    at, cost = positions.tolist(), penalties.tolist()
    back = [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - limit:
            queue.popleft()
        best, i = queue[0]
        back[j] = i
        value = best + limit + cost[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, is_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, with their penalties."""
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalty[::INNER_STEP] = INNER_PENALTY
    penalty[1:][is_end[ids]] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    penalty[[0, -1]] = 0
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


def unpadded(length: int) -> list[int]:
    """Lengths, all powers of two, that add up to ``length``."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


def _pack(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    end = np.array([END_ID], dtype="<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 32
    # The stream not yet written: ids, and per document its id, tokens, and start in the stream.
    streams: list[bytes] = []
    keys: list[int | None] = []
    sizes: list[int] = []
    starts: list[int] = []
    filled = 0

    def write(last: bool) -> pa.RecordBatch | None:
        nonlocal streams, keys, sizes, starts, filled, sequence
        stream = b"".join(streams)
        ids = np.frombuffer(stream, dtype="<u4")
        begin, size = np.array(starts, dtype=np.int64), np.array(sizes, dtype=np.int64)
        positions, penalties = possible_cuts(ids, begin + size, encoder.sentence_end)
        cuts = [0, *choose_cuts(positions, penalties, limit)]
        if last:
            tail = cuts.pop() - cuts[-1]
            cuts += (cuts[-1] + np.cumsum(unpadded(tail))).tolist()
        elif len(cuts) > 2:
            cuts.pop()
        edges = np.array(cuts, dtype=np.int64)
        points = np.union1d(edges, begin[(begin > 0) & (begin < edges[-1])])
        lows, highs = points[:-1], points[1:]
        doc = np.searchsorted(begin, lows, side="right") - 1
        window = np.searchsorted(edges, lows, side="right") - 1
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([keys[d] for d in doc.tolist()], pa.int64()),
                pa.array(lows - begin[doc]),
                pa.array(highs - lows),
                pa.array(
                    [stream[4 * a : 4 * b] for a, b in zip(lows.tolist(), highs.tolist(), strict=True)],
                    pa.binary(),
                ),
                pa.array(size[doc]),
                pa.array(sequence + window),
                pa.array(lows - edges[window]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        sequence += len(edges) - 1
        done = int(edges[-1])
        open_docs = int(np.searchsorted(begin + size, done, side="right"))
        streams, filled = [stream[4 * done :]], len(ids) - done
        keys, sizes = keys[open_docs:], sizes[open_docs:]
        starts = (begin[open_docs:] - done).tolist()
        return out

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = encoder.encode(text or "")
            streams.append(ids + end)
            keys.append(key)
            starts.append(filled)
            sizes.append(len(ids) // 4 + 1)
            filled += sizes[-1]
            if filled >= BLOCK_TOKENS:
                yield write(last=False)
    if filled:
        yield write(last=True)


def pack(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the documents of ``docs`` (``doc_id``, ``text``) and where each lies.

    ``ids`` holds the piece's token ids as little-endian 32-bit values,
    ``start`` counts the document's tokens before it, and ``offset`` those
    before it in its sequence. Lengths that are powers of two need no padding;
    the end of each partition's stream is cut into such. ``ranks_path`` names
    the token ranks of a byte-level BPE vocabulary.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack(batches, ranks_path, sequence_tokens), PIECE_SCHEMA
    )


def ranks_file(folder: str | None = None) -> str:
    """The token ranks in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of a corpus folder's documents lies in the packed sequences."""
    pieces = pack(table(spark, folder, "documents"), ranks_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
