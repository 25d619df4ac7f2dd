"""Detection of text that repeats itself over and over, word by word.

A run is a stretch of words in which every word equals the one ``period`` words
before it, for at least four periods and six words, as long as it can be and with
the smallest such period. Broken page templates, chat loops and generators that got
stuck leave such runs.

Every word of a run occurs at least four times in it. So a word that is rarer than
that in its text cuts the text into segments no run can cross; within a segment
other words are now too rare and cut it again, until none is. Ordinary prose falls
apart at once. What is left is scanned by lags: a run of period q shows as
neighbouring positions whose next q+1 to 2q words recur exactly q words later, so
each doubling of that length finds the runs of one range of periods.

Results for odd rows: a NULL or empty text and a text of under six words have no
run, and collapse to their words joined by spaces; repeated rows are treated alike;
an empty table gives an empty result; other columns pass through, but for those
named like the results, which are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.llm.common import without
from lapforge.llm.word_ids import Numbered, blocks

REPEATS = 4
SHORTEST = 6
# Adversarial texts lose one word a time; the scan is exact on whatever is left.
MOST_LOOKS = 64
RESULT = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"


def split_by_frequency(words: np.ndarray) -> np.ndarray:
    """Positions of ``words`` that a run may hold; negative words separate texts."""
    at = np.flatnonzero(words >= 0)
    stable, looks, names = [], MOST_LOOKS * len(words), int(words.max(initial=0)) + 1
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        long = np.bincount(segment)[segment] >= SHORTEST
        at, segment = at[long], segment[long]
        looks -= len(at)
        if looks < 0:
            stable.append(at)
            break
        _, same, count = np.unique(segment * names + words[at], return_inverse=True, return_counts=True)
        rare = count[same] < REPEATS
        cut = np.zeros(segment[-1] + 1 if len(segment) else 0, dtype=bool)
        cut[segment[rare]] = True
        stable.append(at[~cut[segment]])
        at = at[cut[segment] & ~rare]
    return np.sort(np.concatenate(stable)) if stable else at


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period; negative words separate texts."""
    at = split_by_frequency(words)
    block = np.full(len(words), -1)
    block[at] = words[at]
    size, found = 1, [np.zeros((3, 0), dtype=np.int64)]
    while len(at):
        # Blocks of twice the size, named by the pair of their halves.
        first = at[at + size < len(words)]
        second = block[first + size]
        joined = first[second >= 0]
        names = block[joined] * (int(block.max()) + 1) + second[second >= 0]
        block[at] = -1
        size *= 2
        order = np.argsort(names, kind="stable")
        again = np.diff(names[order]) == 0
        lag = np.zeros(len(joined), dtype=np.int64)
        lag[order[:-1][again]] = np.diff(joined[order])[again]
        found.append(_stretches(joined, lag, size))
        # A run of a longer period holds each block of this size three times.
        group = np.cumsum(np.concatenate([[False], ~again])[: len(joined)])
        frequent = np.bincount(group)[group] >= REPEATS - 1 if len(group) else group.astype(bool)
        block[joined[order[frequent]]] = group[frequent]
        at = joined[block[joined] >= 0]
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _stretches(at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
    """Runs of periods from ``size / 2`` to below ``size``: neighbours whose blocks recur at one lag."""
    hit = (lag >= size // 2) & (lag < size)
    at, lag = at[hit], lag[hit]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
    first = np.flatnonzero(begins)
    length = np.diff(np.append(first, len(at))) - 1 + lag[first] + size
    enough = length >= np.maximum(SHORTEST, REPEATS * lag[first])
    return np.stack([at[first], length, lag[first]])[:, enough]


def _read(texts: list[bytes]) -> pa.StructArray:
    numbered = Numbered(texts)
    # One position between texts, so that no run joins them.
    begin = np.concatenate([[0], np.cumsum(numbered.lengths + 1)])
    words = np.full(begin[-1], -1)
    words[np.arange(len(numbered.ids)) + numbered.text] = numbered.ids
    start, length, period = find_runs(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change) == 0
    collapsed = []
    for i, text in enumerate(numbered.words):
        keep = kept[begin[i] : begin[i] + len(text)]
        collapsed.append(b" ".join(text if keep.all() else [text[k] for k in np.flatnonzero(keep)]))
    offsets = np.searchsorted(start, begin)
    start = start - begin[np.searchsorted(begin, start, side="right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [
            pa.array(numbered.lengths),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
            pa.array(collapsed, pa.binary()),
        ],
        ["n_words", "runs", "collapsed"],
    )


def read_runs(text: pa.Array) -> pa.Array:
    found = [_read(part) for _, part in blocks(text.to_pylist())]
    return pa.concat_arrays(found) if found else _read([])


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, the ``runs`` of each text and its ``collapsed`` text.

    ``runs`` holds start (a word number from 0), length and period, in words. The
    collapsed text keeps the first period of each run.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in without(docs, "n_words", "runs", "collapsed").columns])
    read = docs.select(row.alias("row"), F.arrow_udf(read_runs, RESULT)(F.col("text").cast("binary")).alias("found"))
    return read.select("row.*", "found.n_words", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def _line(run: Column) -> Column:
    return F.concat_ws(",", run["start"], run["length"], run["period"])


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat(_line(r), F.lit("\n"))), "")
    found = with_periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
