"""Shards of nearly equal bytes: whole, balanced and gapless, whatever the texts."""

import collections
import random
import zlib

from lapforge.llm import sharding


def check(spark, rows, shards, schema="doc_id long, text string"):
    docs = spark.createDataFrame(rows, schema)
    found = sharding.shard(docs, shards).collect()
    size = {i: len((t or "").encode()) + 8 for i, t, *_ in rows}
    assert collections.Counter(r["doc_id"] for r in found) == collections.Counter(r[0] for r in rows)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    filled, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r["size"] == size[r["doc_id"]] and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]])
        filled[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    total = sum(r["size"] for r in found)
    for i in range(shards):
        # Each end of a shard lies within half a document of its due place.
        assert abs(filled[i] - total / shards) <= max(size.values())
        assert sorted(slots[i]) == list(range(len(slots[i])))
    return found


def test_shards_are_whole_and_balanced(spark):
    draw = random.Random(1)
    rows = [(i, "é" * int(draw.paretovariate(1.1))) for i in range(3000)]
    # A third of all documents are copies of one text.
    rows += [(10_000 + i, "the same words over and over") for i in range(1500)]
    found = check(spark, rows, 7)
    copies = {r["shard"] for r in found if r["doc_id"] >= 10_000}
    assert len(copies) < 7


def test_overfull_ranges_are_divided(spark, monkeypatch):
    # The first sample is so thin that some ranges come out far too large.
    monkeypatch.setattr(sharding, "SAMPLED", 1)
    rows = [(i, "x" * (i % 50)) for i in range(4000)]
    docs = sharding.sized(spark.createDataFrame(rows, "doc_id long, text string"))
    share = sum(i % 50 + 8 for i in range(4000)) / 60
    bounds, ranges = sharding.cut_ranges(docs, share)
    assert sum(r["rows"] for r in ranges) == 4000
    assert max(r["bytes"] - r["largest"] for r in ranges) <= 2 * share
    check(spark, rows, 5)


def test_odd_rows(spark):
    schema = "doc_id long, text string, shard int, size string"
    check(spark, [(1, None, 5, "a"), (2, "", 5, None), (2, "", 5, None), (3, "z" * 100_000, None, "c")], 3, schema)
    assert sharding.shard(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0
    assert sharding.shard(spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string"), 3).count() == 2


def test_reruns_agree(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "repeat('w ', cast(id % 90 as int)) AS text")
    assert set(sharding.shard(docs).collect()) == set(sharding.shard(docs.repartition(5)).collect())
