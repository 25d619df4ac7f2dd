"""Removal of passages that occur more than once, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else, in the same text or another. This is a sort of all suffixes by their first
``LENGTH`` bytes, done as a distributed merge sort of runs in which suffixes are
ordered by a 64-bit fingerprint of those bytes: a run then sends a few bytes per
suffix instead of some two hundred, and neighbours in a run share their leading
digits, which are not sent again.

Most suffixes need no sorting. Every window of ``LENGTH`` bytes contains a
shorter string with the least hash in it, the same wherever the window occurs;
only windows whose such string occurs again can be repeated.

Results for odd rows: a NULL text is empty; texts shorter than ``LENGTH`` lose
nothing; equal texts lose all they have if they are long enough; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import stored, table

LENGTH = 200
ANCHOR = 60
SPAN = LENGTH - ANCHOR + 1
BASE = 0x9E3779B97F4A7C15 | 1
# Text handled at a time, and suffixes merged in one task.
BLOCK_BYTES = 1 << 21
MERGED_SUFFIXES = 1 << 21


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2^64."""
    steps = np.full((2, n + 1), BASE, dtype=np.uint64)
    steps[1] = pow(BASE, -1, 1 << 64)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in an ascending array."""
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


class Fingerprints:
    """Fingerprints of all strings of a given length in some data."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])])

    def of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def _sliding(x: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    n = len(x) - width + 1
    full = np.full(-(-len(x) // width) * width, worst, dtype=np.uint64)
    full[: len(x)] = x
    rows = full.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    behind = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least hash inside each window of ``data``, and the hash of every place chosen by a window."""
    hashes = Fingerprints(data).of(ANCHOR)
    least = _sliding(hashes, SPAN, np.minimum, (1 << 64) - 1)
    around = np.concatenate([np.zeros(SPAN - 1, np.uint64), least, np.zeros(SPAN - 1, np.uint64)])
    return least, hashes[_sliding(around, SPAN, np.maximum, 0) == hashes]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _choose_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, found, counts = [], [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array(keys, dtype=np.int64), [len(f) for f in found])),
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.concatenate(counts)),
                ],
                names=["key", "anchor", "n"],
            )

        size = 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = _bytes(text)
            if len(data) < LENGTH:
                continue
            values, n = np.unique(anchors(data)[1], return_counts=True)
            keys.append(key), found.append(values), counts.append(n)
            size += len(data)
            if size > BLOCK_BYTES:
                yield block()
                keys, found, counts, size = [], [], [], 0
        if keys:
            yield block()


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the run that each text belongs to; runs hold a bounded number of bytes."""
    run, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        runs = []
        for n in batch.column(1).to_pylist():
            if size + n > BLOCK_BYTES and size:
                run, size = run + 1, 0
            size += n
            runs.append(run)
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int64()), *batch.columns], names=["run", *batch.schema.names])


def suffixes(data: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``data`` whose least hash is among ``repeated``: where, and their fingerprints."""
    at = np.flatnonzero(_among(anchors(data)[0], np.sort(repeated)))
    return at, Fingerprints(data).of(LENGTH)[at]


def _coded(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, equal digits together so that leading zeros compress."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decoded(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _sorted_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    held: dict[int, list[np.ndarray]] = {}

    def write(run: int) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held.pop(run)), return_counts=True)
        keys = np.repeat(keys, np.minimum(n, 2))
        cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        parts = [(i, keys[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([i for i, _ in parts], pa.int32()),
                pa.array([run] * len(parts), pa.int64()),
                pa.array([_coded(p) for _, p in parts], pa.binary()),
            ],
            names=["bucket", "run", "keys"],
        )

    for batch in batches:
        for run, text, repeated in zip(*[batch.column(i).to_pylist() for i in range(2)], batch.column(2), strict=True):
            for other in [r for r in held if r != run]:
                yield write(other)
            values = np.asarray(repeated.values).astype(np.int64).view(np.uint64)
            held.setdefault(run, []).append(suffixes(_bytes(text), values)[1])
    for run in list(held):
        yield write(run)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Merges the runs of one key range; returns to each run its keys that occur only once."""
    runs = [_decoded(k) for k in rows["keys"]]
    merged = np.sort(np.concatenate(runs), kind="stable")
    first = np.ones(len(merged) + 1, dtype=bool)
    first[1:-1] = merged[1:] != merged[:-1]
    single = merged[first[:-1] & first[1:]]
    found = [r[_among(r, single)] for r in runs]
    return pd.DataFrame({"run": rows["run"], "single": [_coded(f) for f in found]})[[len(f) > 0 for f in found]]


def _cut(texts: pd.DataFrame, singles: pd.DataFrame) -> pd.DataFrame:
    """Removes from each text of a run what its repeated windows cover."""
    single = np.sort(np.concatenate([np.zeros(0, np.uint64), *[_decoded(s) for s in singles["single"]]]))
    out = []
    for key, text, repeated in zip(texts["key"], texts["text"], texts["anchors"], strict=True):
        data = _bytes(text)
        at, keys = suffixes(data, np.asarray(repeated, dtype=np.int64).view(np.uint64))
        at = at[~_among(keys, single)]
        change = np.zeros(len(data) + 1, dtype=np.int32)
        change[at] += 1
        change[at + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        kept = hashlib.sha256(data[~gone].tobytes()).hexdigest()
        out.append((key, int(gone.sum()), len(edges) // 2, kept, edges.tolist()))
    return pd.DataFrame(out, columns=["key", "n_removed", "n_spans", "kept_sha256", "edges"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What remains of every text of ``docs`` (``doc_id``, ``text``).

    ``edges`` lists where removed spans begin and end, in bytes.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text, F.length(text)).alias("key"))
    long = keyed.where(F.octet_length("text") >= LENGTH)
    chosen = long.select("key", "text").mapInArrow(_choose_anchors, "key long, anchor long, n long")
    again = chosen.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(F.col("anchor").alias("again"))
    repeated = (
        chosen.join(again, F.col("anchor") == F.col("again"))
        .groupBy(F.col("key").alias("of"))
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    held = long.join(repeated, F.col("key") == F.col("of")).select(
        "key", F.octet_length("text").alias("size"), "text", "anchors"
    )
    runs = stored(
        held.mapInArrow(_number_runs, "run long, key long, size int, text string, anchors array<long>"), "passages"
    )
    total = runs.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-total // MERGED_SUFFIXES))
    merged = (
        runs.select("run", "text", "anchors")
        .mapInArrow(lambda batches: _sorted_runs(batches, buckets), "bucket int, run long, keys binary")
        .groupBy("bucket")
        .applyInPandas(_merge, "run long, single binary")
    )
    cut = (
        runs.groupBy("run")
        .cogroup(merged.groupBy("run"))
        .applyInPandas(_cut, "key long, n_removed long, n_spans long, kept_sha256 string, edges array<long>")
    )
    cut = stored(cut.dropDuplicates(["key"]).withColumnRenamed("key", "of"), "passages-cut")
    whole = keyed.select(
        "doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")
    )
    return whole.join(cut, F.col("key") == F.col("of"), "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        F.coalesce("edges", F.array().cast("array<bigint>")).alias("edges"),
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document of a corpus folder once repeated passages are removed."""
    return remove_repeats(table(spark, folder, "documents")).drop("edges")
