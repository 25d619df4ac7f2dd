"""Best documents for each question by weighted terms, through bit-sliced signatures.

Documents are kept in blocks. A block's signature has one row per document, a Bloom
filter of its terms, stored by column: to ask for a term, the few columns its hashes
name are combined, which answers for all documents of the block at once and never
misses one that holds the term. Terms that a document repeats are entered again for
each level their count reaches, so a signature also bounds how often a term occurs.
Summed by weight this bounds the score of every document. Only those whose bound
reaches the best scores known so far are read and scored exactly; a first look at a
part of the blocks sets that bar for all others.

The questions are put to all documents together, ``QUESTIONS`` at a time.

Results for odd rows: texts that are NULL, empty or without a letter or digit hold no
term, and are never found nor counted; a question without terms finds nothing; rows
of one ``item_id`` ask together; rows that repeat a ``doc_id`` are documents of their
own; equal scores are ordered by ``doc_id``; empty tables give an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import stored, table
from lapforge.llm.word_ids import Numbered, blocks

TOP = 10
# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
FOLDED = bytes(
    (b + 32 if 0x41 <= b <= 0x5A else b) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
LENGTH_SHARE = 90
SATURATION = 8
SCALE = 1_000_000_000

QUESTIONS = 2000
BLOCK_BYTES = 1 << 20
BITS_PER_TERM = 8
HASHES = 3
# Counts at which a term is entered again.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 512, 4096], dtype=np.int64)
FIRST_LOOK = 16
NO_ID = -(1 << 63)

INDEX = (
    "doc_ids array<bigint>, lengths array<bigint>, texts array<binary>, columns int, signature binary, "
    "asked array<struct<term:int,docs:bigint>>"
)


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def _columns(hashes: np.ndarray, level: np.ndarray | int, n: int) -> np.ndarray:
    """The columns of an entry among ``n``, one row per hash function."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] + np.asarray(level, dtype=np.uint64) * np.uint64(HASHES)
    x = (hashes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + seeds * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(n)).astype(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def index_block(ids: list[int], texts: list[bytes], asked: dict[bytes, int]) -> Iterator[dict]:
    """Signatures of some documents, those of similar size together.

    ``asked`` numbers the terms whose documents are counted.
    """
    numbered = Numbered(texts, terms)
    names = max(1, len(numbered.vocabulary))
    pairs, count = np.unique(numbered.text * names + numbered.ids, return_counts=True)
    doc, term = pairs // names, pairs % names
    number = np.array([asked.get(t, -1) for t in numbered.vocabulary], dtype=np.int64)
    holders = np.bincount(number[term] + 1, minlength=1) if len(term) else np.zeros(1, dtype=np.int64)
    counts = [{"term": int(t) - 1, "docs": int(holders[t])} for t in np.flatnonzero(holders) if t]

    reached = np.searchsorted(LEVELS, count, side="right")
    entry = np.repeat(np.arange(len(pairs)), reached)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(reached) - reached, reached)
    entries = np.bincount(doc[entry], minlength=len(texts))
    size_class = np.ceil(np.log2(np.maximum(entries, 1))).astype(np.int64)
    hashes = _hashes(numbered.vocabulary)
    for c in np.unique(size_class[entries > 0]):
        docs = np.flatnonzero((size_class == c) & (entries > 0))
        place = np.full(len(texts), -1)
        place[docs] = np.arange(len(docs))
        mine = place[doc[entry]] >= 0
        n = BITS_PER_TERM << int(c)
        bits = np.zeros((n, len(docs)), dtype=bool)
        bits[_columns(hashes[term[entry[mine]]], level[mine], n), place[doc[entry[mine]]]] = True
        yield {
            "doc_ids": [ids[i] for i in docs],
            "lengths": numbered.lengths[docs].tolist(),
            "texts": [texts[i] for i in docs],
            "columns": n,
            "signature": np.packbits(bits, axis=1).tobytes(),
            "asked": counts,
        }
        counts = []


@dataclass
class Questions:
    """Terms of some questions with their weights, and the corpus figures scores need."""

    items: list
    terms: list[bytes]
    # One entry per question and term, by question.
    term: np.ndarray
    begin: np.ndarray
    documents: int = 0
    length: int = 0
    weight: np.ndarray | None = None

    @classmethod
    def read(cls, rows: list) -> Questions:
        asked: dict = {}
        for r in rows:
            asked.setdefault(r["item_id"], set()).update(terms(r["text"] or b""))
        items = [i for i, t in asked.items() if t]
        words = sorted(set().union(*asked.values()))
        number = {w: i for i, w in enumerate(words)}
        begin = np.cumsum([0, *[len(asked[i]) for i in items]])[:-1]
        term = np.array([number[w] for i in items for w in sorted(asked[i])], dtype=np.int64)
        return cls(items, words, term, begin)

    def weigh(self, documents: int, length: int, holders: dict[int, int]) -> None:
        self.documents, self.length = documents, length
        self.weight = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(self.terms))],
            dtype=np.int64,
        )

    def part(self, count: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of documents that hold it ``count`` times."""
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // self.length
        return SCALE * count // np.maximum(1000 * count + SATURATION * norm, 1)

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Score of each question (rows) in each document, from the part of each term."""
        return np.add.reduceat(parts[self.term] * self.weight[self.term, None], self.begin, axis=0)

    def bounds(self, signature: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """At least the score of each question in each document of a block."""
        hashes, n = _hashes(self.terms), len(lengths)
        reached = np.zeros((len(self.terms), n), dtype=np.int64)
        held = np.full((len(self.terms), signature.shape[1]), 255, dtype=np.uint8)
        for level in range(len(LEVELS)):
            for column in _columns(hashes, level, len(signature)):
                held &= signature[column]
            if not held.any():
                break
            reached += np.unpackbits(held, axis=1, count=n)
        # A count that reaches one level and not the next is below the next.
        most = np.minimum(np.concatenate([[0], LEVELS[1:] - 1, [1 << 31]])[:, None], lengths)
        return self.scores(np.take_along_axis(self.part(most, lengths), reached, axis=0))

    def exact(self, texts: list[bytes], lengths: np.ndarray) -> np.ndarray:
        number = {w: i for i, w in enumerate(self.terms)}
        counts = np.zeros((len(self.terms), len(texts)), dtype=np.int64)
        for i, text in enumerate(texts):
            found = [number[w] for w in terms(text) if w in number]
            np.add.at(counts[:, i], found, 1)
        return self.scores(self.part(counts, lengths))


def search_blocks(batches: Iterator[pa.RecordBatch], asked: Questions, bar: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The best documents of some blocks for each question, of those that reach its ``bar``."""
    bar = bar.copy()
    best = [np.zeros((2, 0), dtype=np.int64) for _ in asked.items]
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            lengths = block["lengths"].values.to_numpy()
            signature = np.frombuffer(block["signature"].as_buffer(), dtype=np.uint8).reshape(block["columns"].as_py(), -1)
            open_ = np.flatnonzero((asked.bounds(signature, lengths) >= bar[:, None]).any(axis=0))
            if not len(open_):
                continue
            ids = block["doc_ids"].values.to_numpy()[open_]
            scores = asked.exact(block["texts"].values.take(pa.array(open_)).to_pylist(), lengths[open_])
            for item in np.flatnonzero((scores >= bar[:, None]).any(axis=1)):
                new = scores[item] >= bar[item]
                both = np.concatenate([best[item], np.stack([scores[item][new], ids[new]])], axis=1)
                best[item] = both[:, np.lexsort((both[1], -both[0]))[:TOP]]
                if best[item].shape[1] == TOP:
                    bar[item] = max(bar[item], best[item][0, -1])
    item = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
    score, doc = np.concatenate(best, axis=1) if best else np.zeros((2, 0), dtype=np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(item, pa.int32()), pa.array(doc), pa.array(score)], names=["item", "doc_id", "score"]
    )


def _ranked(index: DataFrame, asked: Questions, bar: np.ndarray) -> DataFrame:
    found = index.mapInArrow(lambda b: search_blocks(b, asked, bar), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def _search(docs: DataFrame, asked: Questions) -> DataFrame:
    spark = docs.sparkSession
    number = {w: i for i, w in enumerate(asked.terms)}
    schema = spark.createDataFrame([], INDEX).schema
    arrow = pa.schema(
        [
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("texts", pa.list_(pa.binary())),
            ("columns", pa.int32()),
            ("signature", pa.binary()),
            ("asked", pa.list_(pa.struct([("term", pa.int32()), ("docs", pa.int64())]))),
        ]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for begin, texts in blocks(batch.column(1).to_pylist(), BLOCK_BYTES):
                for row in index_block(ids[begin : begin + len(texts)], texts, number):
                    yield pa.RecordBatch.from_pylist([row], schema=arrow)

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary"))
    # Small row groups: one is read at a time, and a row holds the texts of a block.
    index = stored(keyed.mapInArrow(build, schema), "search-blocks", **{"parquet.block.size": 16 << 20})
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    documents, length = index.agg(F.sum(F.size("doc_ids")), F.sum(lengths)).first()
    counted = index.select(F.explode("asked").alias("a")).groupBy("a.term").agg(F.sum("a.docs").alias("docs"))
    asked.weigh(documents or 0, length or 1, {r["term"]: r["docs"] for r in counted.collect()})

    bar = np.ones(len(asked.items), dtype=np.int64)
    some = index.where(F.xxhash64(F.col("doc_ids")[0]) % FIRST_LOOK == 0)
    for r in _ranked(some, asked, bar).where(F.col("rank") == TOP).collect():
        bar[r["item"]] = r["score"]
    names = spark.createDataFrame([(n, i) for n, i in enumerate(asked.items)], "item int, item_id long")
    return (
        _ranked(index, asked, bar)
        .join(F.broadcast(names), "item")
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
    )


def ranked_search(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """The highest-scoring documents of ``docs`` for each row of ``questions`` (``item_id``, ``text``)."""
    asked = questions.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    parts = max(1, -(-asked.count() // QUESTIONS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(parts):
        some = Questions.read(asked.where(part == i).collect())
        if some.items:
            found = found.unionByName(_search(docs, some))
    return found


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a corpus folder for each benchmark item."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
