"""Periodic runs against a scan of every start and period."""

import random

import numpy as np

from lapforge.llm import periodic_runs


def brute(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                part = words[start : start + length]
                if all(any(part[i] != part[i + q] for i in range(length - q)) for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_texts(seed, n):
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        letters = "abcdefghij"[: draw.randint(1, 6)]
        words = [draw.choice(letters) for _ in range(draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            part = [draw.choice(letters) for _ in range(draw.randint(1, 9))]
            words += part * draw.randint(2, 7) + part[: draw.randint(0, len(part))]
        texts.append(words)
    return texts


def test_runs_equal_brute_force():
    texts = random_texts(5, 3000)
    words = np.array([x for t in texts for x in [*[ord(w) - 97 for w in t], -1]])
    start, length, period = periodic_runs.find_runs(words)
    expected, base = [], 0
    for t in texts:
        expected += [(base + s, n, p) for s, n, p in brute(t)]
        base += len(t) + 1
    assert len(expected) > 2000
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == expected


def test_texts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("lapforge.llm.word_ids.BLOCK_BYTES", 200)
    texts = [" \n".join(t) for t in random_texts(6, 300)] + [None, "", "  \t", "é é é é é é 日", "no break " * 6]
    docs = spark.createDataFrame(
        [(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, _read string, runs int"
    )
    rows = periodic_runs.with_periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        runs = [tuple(x) for x in r["runs"]]
        assert (r["n_words"], runs, r["collapsed"]) == (len(words), brute(words), collapsed(words, brute(words)))
    assert periodic_runs.run_digests(docs.where("false")).count() == 0


def test_longest_run_and_ties(spark):
    # Two runs of equal length: the first counts.
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "x y z")], "doc_id long, text string")
    one, none = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (2, 0, 6, 1, 6000)
    assert none["n_runs"] == 0 and none["start"] is None and none["exponent_milli"] is None


def test_long_texts_finish():
    # A million words in one loop, and a text from which splitting takes few words at a time.
    loop = np.tile(np.arange(1000), 1000)
    assert [x.tolist() for x in periodic_runs.find_runs(loop)] == [[0], [1_000_000], [1000]]
    chain = np.array([x for i in range(100_000) for x in (i, i + 1, i, i + 1)])
    assert len(periodic_runs.find_runs(chain)[0]) == 0
