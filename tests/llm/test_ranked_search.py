"""Ranked search against scoring every document for every question."""

import math
import random
import re

import numpy as np

from lapforge.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, questions):
    counts = {}
    for i, text in docs:
        found = [t.translate(FOLD) for t in TERM.findall(text or "")]
        if found:
            counts[i] = {t: found.count(t) for t in set(found)}
    total, length = len(counts), sum(sum(c.values()) for c in counts.values())
    rows = []
    for item, text in questions:
        asked = {t.translate(FOLD) for t in TERM.findall(text or "")}
        scores = []
        for i, c in counts.items():
            m = 100 - 90 + (90 * sum(c.values()) * total) // length
            score = 0
            for t in asked & set(c):
                df = sum(t in other for other in counts.values())
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(rows)


def corpus(seed, n):
    draw = random.Random(seed)
    words = [f"W{int(draw.paretovariate(0.7))}" for _ in range(4000)] + ["É", "été", "a_b", "Straße", "日本", "x-y"]
    texts = [" ".join(draw.choices(words, k=int(draw.paretovariate(0.6)) % 900)) for _ in range(n)]
    return texts + texts[:40], words


def test_best_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(ranked_search, "FIRST_LOOK", 3)
    texts, words = corpus(1, 500)
    docs = list(enumerate([*texts, None, "", "... !?"]))
    draw = random.Random(2)
    questions = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(25)]
    questions += [(90, None), (91, ""), (92, "nowhere"), (93, "É, W1 w1")]
    found = ranked_search.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(questions, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect())) == brute(docs, questions)


def test_bounds_hold_and_exclude():
    texts, words = corpus(4, 400)
    texts = [t.encode() for t in texts if t]
    asked = ranked_search.Questions.read([{"item_id": i, "text": " ".join(words[i * 20 : i * 20 + 12]).encode()} for i in range(30)])
    asked.weigh(len(texts), sum(len(ranked_search.terms(t)) for t in texts), {})
    looser = []
    for row in ranked_search.index_block(list(range(len(texts))), texts, {}):
        lengths = np.array(row["lengths"])
        signature = np.frombuffer(row["signature"], dtype=np.uint8).reshape(row["columns"], -1)
        bound, score = asked.bounds(signature, lengths), asked.exact(row["texts"], lengths)
        assert (bound >= score).all()
        looser.append((bound.sum() + 1) / (score.sum() + 1))
    assert np.median(looser) < 1.5


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "one two", 1), (5, "one", 2), (5, "one", 2), (7, None, None)], "doc_id long, text string, score long"
    )
    items = spark.createDataFrame([(1, "one"), (1, "two"), (None, "one")], "item_id long, text string")
    found = ranked_search.ranked_search(docs, items).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [
        (None, 1, 5), (None, 2, 5), (None, 3, None), (1, 1, None), (1, 2, 5), (1, 3, 5),
    ]
    assert ranked_search.ranked_search(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_search(docs, items.where("false")).count() == 0
