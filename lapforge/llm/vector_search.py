"""Nearest vectors by inner product through a permutation index.

A fixed number of vectors serve as pivots, and every vector is described by the
order in which it meets them, nearest first. It is posted in the inverted files
of its first few pivots; a query looks through the files of more of its own.
Within a file, vectors are ranked by the footrule distance between their pivot
order and the query's, and the best of them are ranked again by the exact inner
product. Files and the queries that read them are split into blocks of bounded
size, so a file that a frequent vector fills spreads over many tasks.

Results for odd rows: vectors that are NULL, all zero, or hold a NULL, NaN or
infinite component take no part; equal scores are ordered by identifier; a row
repeated under one identifier counts once; an empty table gives no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import stored, table

PIVOTS = 128
# Vectors looked at to choose pivots that differ from each other.
PIVOT_CANDIDATES = 1024
POSTED = 5
PROBED = 32
# Best of a file by footrule distance that are ranked again: a share, and a least number.
RERANKED_SHARE = 0.2
RERANKED_LEAST = 1000
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
# Queries compared with a block at a time.
COMPARED_QUERIES = 256
# Ranks are compared by which of these they are below; near pivots tell most.
RANK_LEVELS = (4, 12, 28, 60)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array of DOUBLE) of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Unit vectors of different directions from a bounded sample."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_CANDIDATES).collect()
    if not rows:
        return np.zeros((0, 0))
    sample = np.array([r["vector"] for r in rows])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    chosen: list[int] = []
    spare: list[int] = []
    for i in range(len(sample)):
        (spare if chosen and (sample[chosen] @ sample[i]).max() > 0.9 else chosen).append(i)
        if len(chosen) == PIVOTS:
            break
    return sample[(chosen + spare)[:PIVOTS]]


def with_permutations(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds each pivot's rank in a vector's order, and the pivots it meets first."""

    def permute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["vector"].to_numpy())
            order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")
            ranks = np.empty(order.shape, dtype=np.uint8)
            np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.uint8)[None], axis=1)
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"],
                    "vector": [v.tobytes() for v in x],
                    "ranks": [r.tobytes() for r in ranks],
                    "nearest": list(order[:, :PROBED].astype(np.int32)),
                }
            )

    return vectors.mapInPandas(permute, "vec_id long, vector binary, ranks binary, nearest array<int>")


def _matrix(column: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=dtype).reshape(len(column), -1)


def _closeness(ranks: np.ndarray) -> np.ndarray:
    """Per vector and level, which pivots rank below that level, as a row of 0 and 1.

    As many pivots rank below a level in every order, so the product of two rows
    falls as the footrule distance of the ranks, rounded to levels, grows.
    """
    return np.concatenate([ranks < level for level in RANK_LEVELS], axis=1).astype(np.float32)


def search_file(file: tuple, queries: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ``k`` best of one inverted file and their scores.

    ``file`` and ``queries`` are identifiers, vectors and ranks; those of the file ascend by identifier.
    """
    (ids, vectors, ranks), (own_ids, own_vectors, own_ranks) = file, queries
    wanted = max(RERANKED_LEAST, int(RERANKED_SHARE * len(ids)))
    close = _closeness(ranks).T if wanted < len(ids) else None
    for start in range(0, len(own_ids), COMPARED_QUERIES):
        if close is not None:
            near = -(_closeness(own_ranks[start : start + COMPARED_QUERIES]) @ close)
        for i in range(start, min(start + COMPARED_QUERIES, len(own_ids))):
            best = np.arange(len(ids))
            if close is not None:
                best = np.sort(np.argpartition(near[i - start], wanted)[:wanted])
            best = best[ids[best] != own_ids[i]]
            if len(best) > k:
                # Products of whole matrices may differ in the last digits between equal vectors.
                rough = vectors[best] @ own_vectors[i]
                least = np.partition(rough, -k)[-k]
                best = best[rough >= least - 1e-9 * np.abs(rough).max()]
            scores = (vectors[best] * own_vectors[i]).sum(axis=1)
            top = np.argsort(-scores, kind="stable")[:k]
            yield own_ids[i], ids[best[top]], scores[top]


def _blocks(counts: dict[int, int], size: int) -> Column:
    """Number of blocks for each pivot's rows, as an expression over ``pivot``."""
    return F.array(*[F.lit(-(-counts.get(p, 0) // size) or 1) for p in range(PIVOTS)])[F.col("pivot")]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for every row of ``vectors`` where ``is_query`` holds."""
    vectors = usable(vectors)
    indexed = stored(with_permutations(vectors, choose_pivots(vectors)), "permutations")
    posted = indexed.select("*", F.explode(F.slice("nearest", 1, POSTED)).alias("pivot"))
    asked = indexed.where(is_query).select("*", F.explode("nearest").alias("pivot"))
    sizes = {
        r["pivot"]: (r["posted"], r["asked"])
        for r in posted.select("pivot", F.lit(1).alias("p"), F.lit(0).alias("q"))
        .unionByName(asked.select("pivot", F.lit(0).alias("p"), F.lit(1).alias("q")))
        .groupBy("pivot")
        .agg(F.sum("p").alias("posted"), F.sum("q").alias("asked"))
        .collect()
    }
    blocks = _blocks({p: n for p, (n, _) in sizes.items()}, BLOCK_VECTORS)
    groups = _blocks({p: n for p, (_, n) in sizes.items()}, BLOCK_QUERIES)
    spread = F.xxhash64("vec_id")
    upto = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    columns = ["pivot", "block", "group", "vec_id", "vector", "ranks"]
    posted = posted.withColumn("block", F.pmod(spread, blocks).cast("int")).withColumn("group", upto(groups))
    asked = asked.withColumn("group", F.pmod(spread, groups).cast("int")).withColumn("block", upto(blocks))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        sides = [
            (part["vec_id"].to_numpy(), _matrix(part["vector"], np.float64), _matrix(part["ranks"], np.uint8))
            for part in (rows[~rows["asks"]], rows[rows["asks"]])
            if len(part)
        ]
        found = list(search_file(*sides, k)) if len(sides) == 2 else []
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        asked, near, scores = zip(*found, strict=True)
        return pd.DataFrame(
            {
                "query_id": np.repeat(asked, [len(n) for n in near]),
                "vec_id": np.concatenate(near),
                "score": np.concatenate(scores),
            }
        )

    found = (
        posted.select(*columns, F.lit(False).alias("asks"))
        .unionByName(asked.select(*columns, F.lit(True).alias("asks")))
        .groupBy("pivot", "block", "group")
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth identifier of a corpus folder."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
