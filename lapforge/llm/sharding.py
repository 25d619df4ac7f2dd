"""Shards of nearly equal bytes, cut from one order of all documents.

Documents are ordered by a hash of their text, then of their identifier, so copies
of a text lie side by side and a text that fills much of the corpus spreads over as
many shards as it needs. A sample of keys, drawn in proportion to size, gives
boundaries that cut this order into many more ranges than shards. Every range is
then measured over all documents, and overfull ones are divided again by a sample of
their own. Running sums inside the ranges place each document exactly, and a shard
ends at the document in which its share of the bytes does.

Only key, size and identifier of a document are moved. The sample and the ranges
are held by the driver: one range for every ``RANGE_ROWS`` documents, and
``SAMPLED`` keys a range.

Results for odd rows: a NULL text has no bytes and still a place; documents that are
repeated, or have no identifier, are placed each; with fewer documents than shards
some shards stay empty; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import stored, table

SHARDS = 24
# What a document takes beside its text: the length that stands before it in a shard.
RECORD_BYTES = 8
RANGES_PER_SHARD = 8
RANGE_ROWS = 1_000_000
SAMPLED = 32
# A range of more than this many times its share is divided.
OVERFULL = 2.0


def _half(value: Column) -> Column:
    return value.bitwiseAND((1 << 32) - 1)


def sized(docs: DataFrame) -> DataFrame:
    """Identifier, size, checksum and key of every document."""
    text = F.coalesce("text", F.lit(""))
    key = F.shiftleft(F.xxhash64(text), 32).bitwiseOR(_half(F.xxhash64(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        key.alias("key"),
    )


def range_of(key: Column, bounds: np.ndarray) -> Column:
    """Number of the range a key lies in; a bound is the least key of its range."""

    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    return F.arrow_udf(find, "int")(key)


def draw_bounds(docs: DataFrame, share: float) -> np.ndarray:
    """Keys that cut ``docs`` into ranges of about ``share`` bytes, by a sample weighted by size."""
    step = share / SAMPLED
    # Evenly spread over [0, 1) and the same whenever a task is run again.
    draw = _half(F.xxhash64("key", "doc_id")) / float(1 << 32)
    sample = docs.where(draw * step < F.col("size")).groupBy("key").agg(F.sum(F.greatest("size", F.lit(step))).alias("weight"))
    rows = sorted((r["key"], r["weight"]) for r in sample.collect())
    keys = np.array([k for k, _ in rows], dtype=np.int64)
    filled = np.floor(np.cumsum([w for _, w in rows]) / share)
    return keys[1:][np.diff(filled) > 0] if len(keys) else keys


def measure(docs: DataFrame, bounds: np.ndarray) -> list:
    """Rows, bytes, largest document and outer keys of each range, in order."""
    ranges = docs.groupBy(range_of(F.col("key"), bounds).alias("range")).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    return sorted(ranges.collect())


def cut_ranges(docs: DataFrame, share: float) -> tuple[np.ndarray, list]:
    """Bounds of ranges that hold about ``share`` bytes each, and what every range holds."""
    bounds = draw_bounds(docs, share)
    while True:
        ranges = measure(docs, bounds)
        # One document, or copies under one identifier, cannot be divided by key.
        overfull = [r for r in ranges if r["bytes"] - r["largest"] > OVERFULL * share and r["first"] < r["last"]]
        if not overfull:
            return bounds, ranges
        inside = range_of(F.col("key"), bounds).isin([r["range"] for r in overfull])
        middles = [(r["first"] + r["last"] + 1) // 2 for r in overfull]
        bounds = np.unique(np.concatenate([bounds, draw_bounds(docs.where(inside), share), np.array(middles, np.int64)]))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with its ``size`` and the checksum of its text.

    Slots count from 0 in each shard without a gap.
    """
    spark = docs.sparkSession
    keyed = stored(sized(docs), "sized-documents")
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bounds, ranges = cut_ranges(keyed, total / max(shards * RANGES_PER_SHARD, rows // RANGE_ROWS) if rows else 1.0)
    before, bytes_before, offsets = 0, 0, []
    for r in ranges:
        offsets.append((r["range"], before, bytes_before))
        before, bytes_before = before + r["rows"], bytes_before + r["bytes"]
    offsets = spark.createDataFrame(offsets, "range int, rows_before long, bytes_before long")
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = (
        keyed.withColumn("range", range_of(F.col("key"), bounds))
        .join(F.broadcast(offsets), "range")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.floor(middle * shards / F.lit(total)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(order) - 1).alias("place"),
        )
    )
    placed = stored(placed, "placed-documents")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of nearly equal bytes from all documents of a corpus folder.

    ``grown_shard`` is for laws that place a document by its key alone, so it is NULL.
    """
    return shard(table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
