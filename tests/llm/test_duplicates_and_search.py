"""Near duplicates, repeated passages, components and vector search against brute force."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from lapforge.llm import near_duplicates, repeated_passages, stages, vector_search
from lapforge.llm.components import components


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # Small blocks, so that a group spans several of them.
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 3)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for _ in range(70):
        words = list(base)
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"y{draw.randrange(10**6)}" for _ in range(80)) for _ in range(20)]
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_scattered_changes_keep_texts_apart(spark):
    # 0.82 of the four-word shingles are shared, but 0.78 of the five-word ones.
    words = [f"w{i}" for i in range(1000)]
    changed = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert stages.drop_near_duplicates(spark, docs, "").count() == 2
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()} == {1}


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choice("abcdefgh é\n") for _ in range(n))
    shared = prose(260)
    texts = [None, "", "short", prose(500), shared + prose(300), prose(150) + shared, "ab" * 400, prose(200)]
    texts += [texts[7], prose(100) + shared[:150] + prose(90)]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for s in range(len(d) - 199):
            seen[d[s : s + 200]] = seen.get(d[s : s + 200], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 2, dtype=bool)
        for s in range(len(d) - 199):
            if seen[d[s : s + 200]] > 1:
                gone[s + 1 : s + 201] = True
        kept = bytes(b for b, g in zip(d, gone[1:], strict=False) if not g)
        expected[i] = (len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected


def test_search_finds_nearest_and_skips_unusable_vectors(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(1500, 16)).astype("f4").astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    by_query = {}
    for r in sorted(found.collect()):
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(by_query) == list(range(0, 1500, 20))
    hits = 0
    for q, near in by_query.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(near) & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(by_query)


def test_search_returns_all_of_a_small_table(spark):
    rows = [(i, [1.0, float(i // 2)]) for i in range(5)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [1, 2, 3, 4]
