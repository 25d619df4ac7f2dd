"""Near-duplicate documents: MinHash signatures joined on nearly equal parts.

A document's set of word shingles, five words long by default, is summed up in a signature of 64
minima. Sets with a similarity of 0.8 or more differ in more than
``MAX_DIFFERENT`` minima only about once in 5,000 times. The signature is cut
into so many chunks that signatures within that distance agree, but for one
minimum, in some chunk; so each document is listed under every chunk with each
of its minima left out in turn, and documents sharing an entry are candidates.

Equal sets are joined first. Candidates are gathered into clusters, and inside
each cluster the full sets are compared in blocks of bounded size: first every
block with a few common pivots, which joins the bulk of even a huge group, then
only what is still apart. Links are thus confirmed exactly, and none is skipped.

Results for odd rows: texts without words link to nothing; documents without
an identifier form no part of any group; repeated rows join like any copies;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import stored, table
from lapforge.llm.components import components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
MINIMA = 64
# Expected difference at the similarity asked for is 12.8 minima, give or take 3.2.
MAX_DIFFERENT = 24
CHUNKS = (MAX_DIFFERENT + 2) // 2
# Texts hashed at a time, in bytes.
HASHED_BYTES = 1 << 21
# Sets compared in one task, and pivots that stand in every block of a cluster.
BLOCK_SETS = 1500
PIVOTS = 48



def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    multipliers = _mixed(np.arange(1, shingle_words + 1, dtype=np.uint64)) | np.uint64(1)
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), dtype=np.uint8)
    begin = np.cumsum([1] + [len(p) + 1 for p in parts])
    visible = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(visible[1:] != visible[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    at = np.flatnonzero(visible)
    first = np.cumsum(ends - starts) - (ends - starts)
    place = np.arange(len(at)) - np.repeat(first, ends - starts)
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x100000001B3, dtype=np.uint64))
    words = _mixed(np.add.reduceat(data[at] * powers[place], first))
    bounds = np.searchsorted(starts, begin)
    padded = np.concatenate([words, np.zeros(shingle_words, np.uint64)])
    n = len(words)
    joined = _mixed(sum(padded[k : n + k] * multipliers[k] for k in range(shingle_words)))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= shingle_words:
            out.append(np.unique(joined[a : b - shingle_words + 1]))
        elif b > a:
            out.append(_mixed(np.sum(words[a:b] * multipliers[: b - a], dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The 64 minima of each non-empty set under as many hash functions."""
    seeds = np.random.default_rng(11).integers(0, 1 << 32, size=(2, MINIMA), dtype=np.uint32)
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    found = np.empty((len(sets), MINIMA), dtype=np.uint32)
    for j in range(MINIMA):
        found[:, j] = np.minimum.reduceat(flat * (seeds[0, j] | np.uint32(1)) ^ seeds[1, j], first)
    return found


def chunk_keys(minima: np.ndarray) -> np.ndarray:
    """Per signature, a key for every chunk with each of its minima left out."""
    wide = _mixed(minima.astype(np.uint64) + (np.arange(MINIMA, dtype=np.uint64) << np.uint64(32)))
    keys = np.empty_like(wide)
    for chunk in np.array_split(np.arange(MINIMA), CHUNKS):
        whole = wide[:, chunk].sum(axis=1, dtype=np.uint64)
        for j in chunk:
            keys[:, j] = _mixed(whole - wide[:, j] + np.uint64(j + 1))
    return keys.view(np.int64)


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end] or "") <= HASHED_BYTES):
            size += len(texts[end] or "")
            end += 1
        yield at, end
        at = end


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in _blocks(texts):
            sets = shingle_sets(texts[a:b], shingle_words)
            some = [s for s in sets if len(s)]
            keys = iter(chunk_keys(signatures(some)) if some else ())
            # Two sums over a set tell it from any other.
            same = [[int(s.sum(dtype=np.uint64).view(np.int64)), int(_mixed(s).sum(dtype=np.uint64).view(np.int64))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(a, b - a),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(same, pa.list_(pa.int64())),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "same", "keys"],
            )


def link_sets(sets: list[np.ndarray], groups: np.ndarray, left: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different groups, enough to join all that belong together.

    Only sets marked ``left`` are looked up, against all others, by an inverted
    index over the shingles.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    postings = owners[np.argsort(ids, kind="stable")]
    counts = np.bincount(ids, minlength=len(shingles))
    start = np.cumsum(counts) - counts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root = groups.copy()
    links = []
    for i in np.flatnonzero(left).tolist():
        own = ids[bounds[i] : bounds[i + 1]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        n = counts[own]
        at = np.repeat(start[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(postings[at], minlength=len(sets))
        near = 100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)
        for other in np.unique(root[near & (root != root[i])]).tolist():
            links.append((i, int(np.flatnonzero(near & (root == other))[0])))
            root[root == other] = root[i]
    return links


def _link_block(rows: pd.DataFrame, shingle_words: int) -> pd.DataFrame:
    # Texts travel instead of their sets, which are larger and do not compress.
    texts = rows["text"].tolist()
    sets = [s for a, b in _blocks(texts) for s in shingle_sets(texts[a:b], shingle_words)]
    _, groups = np.unique(rows["component"].to_numpy(), return_inverse=True)
    links = link_sets(sets, groups, rows["looked_up"].to_numpy(dtype=bool))
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")


def _labelled(nodes: DataFrame, id_column: str, found: DataFrame) -> DataFrame:
    """``nodes`` with the component of ``id_column``; nodes without links are their own."""
    return (
        nodes.join(found, F.col(id_column) == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", id_column))
        .drop("node")
    )


def candidate_clusters(signed: DataFrame) -> DataFrame:
    """Clusters (``node``, ``component``) of documents that share a chunk key."""
    entries = signed.select("id", F.explode("keys").alias("key"))
    shared = (
        entries.groupBy("key")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"))
        .where(F.col("least") < F.col("most"))
        .select(F.col("key").alias("shared_key"), "least")
    )
    return components(
        entries.join(shared, F.col("key") == F.col("shared_key"))
        .where(F.col("id") != F.col("least"))
        .select(F.col("id").alias("a"), F.col("least").alias("b"))
    )


def in_blocks(clusters: DataFrame) -> DataFrame:
    """``clusters`` with the number of blocks of each cluster and the block of each document."""
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")
    )
    return clusters.join(sizes, F.col("component") == F.col("cluster")).select(
        "node", "cluster", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    )


def exact_links(members: DataFrame, shingle_words: int) -> DataFrame:
    """Links among the sets of each cluster (``cluster``, ``blocks``, ``block``, ``id``, ``text``)."""
    schema = "a long, b long"
    own = F.col("id").alias("component")
    # Pivots: members whose hashes fall into a slice that holds about PIVOTS of them.
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks") * BLOCK_SETS) < PIVOTS
    copies = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = (
        members.select("cluster", F.explode(copies).alias("at"), "id", own, F.lit(True).alias("looked_up"), "text")
        .groupBy("cluster", "at")
        .applyInPandas(lambda rows: _link_block(rows, shingle_words), schema)
    )
    first = stored(first, "links")
    # What is still apart from its cluster's largest part is compared with every block.
    large = members.where(F.col("blocks") > 1)
    if large.isEmpty():
        return first
    parts = stored(_labelled(large, "id", components(first)), "cluster-parts")
    sizes = parts.groupBy("cluster", "component").count()
    main = sizes.groupBy(F.col("cluster").alias("of")).agg(
        F.max_by("component", F.struct("count", "component")).alias("main")
    )
    apart = parts.join(main, F.col("cluster") == F.col("of")).withColumn(
        "looked_up", F.col("component") != F.col("main")
    )
    groups = apart.where("looked_up").groupBy(F.col("cluster").alias("in")).agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("groups")
    )
    apart = apart.join(groups, F.col("cluster") == F.col("in"))
    group = F.pmod(F.xxhash64("id", F.lit(2)), F.col("groups"))
    looked_up = apart.where("looked_up").select(
        "cluster", group.alias("group"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at"),
        "id", "component", "looked_up", "text",
    )
    others = apart.select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.col("block").alias("at"),
        "id", "component", F.lit(False).alias("looked_up"), "text",
    )
    # The joins above deal rows by cluster; without a new deal, one task would get a whole cluster.
    dealt = looked_up.unionByName(others).repartition("cluster", "group", "at")
    rest = dealt.groupBy("cluster", "group", "at").applyInPandas(lambda rows: _link_block(rows, shingle_words), schema)
    return first.unionByName(stored(rest, "links"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document (``doc_id``, ``text``)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(
        docs.mapInArrow(
            lambda batches: _sign(batches, shingle_words),
            "doc_id long, n_shingles long, same array<long>, keys array<long>",
        ),
        "signatures",
    )
    same = F.col("same")
    some = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    least = some.groupBy(same[0].alias("s0"), same[1].alias("s1")).agg(F.min("doc_id").alias("id"))
    least = stored(least, "distinct-sets")
    # One document stands for all with its set; several rows may carry its identifier.
    standing = some.join(
        least, (same[0] == F.col("s0")) & (same[1] == F.col("s1")) & (F.col("doc_id") == F.col("id"))
    )
    clusters = stored(candidate_clusters(standing.select("id", "keys")), "clusters")
    # Clustered documents grow with the corpus, so they are merged, never broadcast.
    members = docs.join(in_blocks(clusters).hint("merge"), F.col("doc_id") == F.col("node")).select(
        "cluster", "blocks", "block", F.col("doc_id").alias("id"), "text"
    )
    copies = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").join(
        least, (same[0] == F.col("s0")) & (same[1] == F.col("s1"))
    )
    links = exact_links(stored(members, "cluster-texts"), shingle_words)
    found = stored(
        components(
            links.unionByName(
                copies.where(F.col("doc_id") != F.col("id")).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
            )
        ),
        "components",
    )
    return _labelled(signed.select("doc_id", "n_shingles"), "doc_id", found).withColumnRenamed(
        "component", "component_id"
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of a corpus folder, and whether it stands for it."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
