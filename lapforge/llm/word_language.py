"""Languages of the words of a text, by a linear-chain conditional random field.

Every word is scored for every language by its letter n-grams (those at the
edges are its affixes) and by a lexicon of frequent words. Learned transitions
tie neighbouring words together, and the forward-backward algorithm gives each
word's language probabilities, so that texts switching between languages are
labelled piece by piece. A document's language is the one its words favour.

The model is fitted on a bounded sample of labelled documents, whose pieces are
chained in random order so that transitions between languages are seen.

Results for odd rows: a text that is NULL or has no letters is ``und`` with
score 0; with no labelled documents every text is; repeated rows are treated
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lapforge.llm.common import table, word_array

# Labelled documents per language, and words of each, that the model learns from.
SAMPLE_DOCUMENTS = 250
SAMPLE_WORDS = 150
LEXICON_WORDS = 4096
TABLE_BITS = 16
ITERATIONS = 60
UNDETERMINED = "und"
# Characters scored, and words labelled, at a time; they bound a task's memory.
SCORED_CHARS = 1 << 20
LABELLED_WORDS = 1 << 20

RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters[codes]


@dataclass
class Words:
    """The words of some texts: hashed features of each letter, and where words start."""

    features: np.ndarray  # (3, letters)
    starts: np.ndarray  # first letter of each word, in letters
    hashes: np.ndarray  # of whole words
    at: np.ndarray  # first character of each word


def split_words(codes: np.ndarray) -> Words:
    """Words, as runs of letters, of lower-cased characters that begin and end with a non-letter."""
    letter = _is_letter(codes)
    c0 = np.where(letter, codes, 0).astype(np.uint64)
    where = np.flatnonzero(letter)
    before, here, after = c0[where - 1], c0[where], c0[where + 1]
    earlier = np.where(before > 0, c0[np.maximum(where - 2, 0)], 0)
    shift = np.uint64(64 - TABLE_BITS)
    mix = np.uint64(0x9E3779B97F4A7C15)
    pair = before << np.uint64(21) | here
    triple = pair << np.uint64(21) | after
    features = np.stack(
        [
            ((pair + np.uint64(1 << 62)) * mix) >> shift,
            (triple * mix) >> shift,
            ((triple ^ (earlier * np.uint64(0xD6E8FEB86659FD93))) * mix) >> shift,
        ]
    ).astype(np.int64)
    starts = np.flatnonzero(before == 0)
    place = np.arange(len(where)) - np.repeat(starts, np.diff(np.append(starts, len(where))))
    powers = np.cumprod(np.full(64, 0x100000001B3, dtype=np.uint64))
    hashes = np.add.reduceat(here * powers[place % 64], starts) if len(starts) else np.zeros(0, np.uint64)
    return Words(features, starts, hashes, where[starts])


def to_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of lower-cased texts, each led by a line break, and where each text starts."""
    joined = "\n" + "\n".join(t.lower() for t in texts) + "\n"
    lengths = [len(t.lower()) + 1 for t in texts]
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return codes, np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (buckets, languages)
    lexicon: np.ndarray  # sorted word hashes
    lexicon_weights: np.ndarray  # (words + 1, languages); the last row is for unlisted words
    transitions: np.ndarray  # (languages, languages)

    def entries(self, words: Words) -> np.ndarray:
        """Lexicon row of each word."""
        if not len(self.lexicon):
            return np.zeros(len(words.hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.hashes, at, len(self.lexicon))

    def emissions(self, words: Words) -> np.ndarray:
        """Score of every word for every language."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        letters = self.weights[words.features[0]]
        letters += self.weights[words.features[1]]
        letters += self.weights[words.features[2]]
        return np.add.reduceat(letters, words.starts, axis=0) + self.lexicon_weights[self.entries(words)]


def marginals(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each word, and summed probabilities of each transition.

    ``lengths`` gives the words of each sequence, all at least 1. All sequences
    advance together, longest first, so that each step is one array operation.
    """
    n, k = emissions.shape
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    p = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(p.dtype)
    forward = np.empty_like(p)
    state = np.full((len(sizes), k), 1.0 / k, dtype=p.dtype)
    for t, m in enumerate(active.tolist()):
        at = starts[:m] + t
        state = (state[:m] @ step if t else state[:m]) * p[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    backward = np.ones_like(p)
    pairs = np.zeros((k, k))
    state = np.empty((0, k), dtype=p.dtype)
    for t in range(len(active) - 2, -1, -1):
        m = int(active[t + 1])
        later = np.ones((m, k), dtype=p.dtype)
        later[: len(state)] = state
        at = starts[:m] + t
        seen = later * p[at + 1]
        seen /= seen.sum(axis=1, keepdims=True)
        state = seen @ step.T
        backward[at] = state
        scale = (forward[at] * state).sum(axis=1, keepdims=True)
        pairs += (forward[at] / scale).T @ seen * step
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), pairs


def fit(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Maximum-likelihood weights from texts of one language each."""
    languages = sorted(set(labels))
    k, draw = len(languages), np.random.default_rng(seed)
    pieces = []
    for text, label in zip(texts, labels, strict=True):
        words, at = text.split(), 0
        while at < len(words):
            size = int(draw.integers(4, 50))
            pieces.append((" ".join(words[at : at + size]), languages.index(label)))
            at += size
    pieces = [pieces[i] for i in draw.permutation(len(pieces))]
    codes, begin = to_codes([t for t, _ in pieces])
    words = split_words(codes)
    owner = np.searchsorted(begin, words.at, side="right") - 1
    truth = np.array([label for _, label in pieces])[owner]
    n = len(truth)
    lengths = np.full(-(-n // 100), 100)
    lengths[-1] = n - 100 * (len(lengths) - 1)
    hashes, counts = np.unique(words.hashes, return_counts=True)
    frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    lexicon = np.sort(hashes[frequent[counts[frequent] > 2]])
    model = LanguageModel(
        languages,
        np.zeros((1 << TABLE_BITS, k), dtype=np.float32),
        lexicon,
        np.zeros((len(lexicon) + 1, k), dtype=np.float32),
        np.zeros((k, k), dtype=np.float32),
    )
    entries = model.entries(words)
    of_letter = np.repeat(np.arange(n), np.diff(np.append(words.starts, words.features.shape[1])))
    first = np.ones(n, dtype=bool)
    first[1:] = np.arange(1, n) % 100 == 0
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:-1][~first[1:]], truth[1:][~first[1:]]), 1)
    observed = np.eye(k)[truth]
    tables = (model.weights, model.lexicon_weights, model.transitions)
    squares = [np.full(t.shape, 1e-3) for t in tables]
    for _ in range(ITERATIONS):
        found, pairs = marginals(model.emissions(words), model.transitions, lengths)
        error = observed - found
        by_letter = error[of_letter]
        letters, listed = np.zeros(model.weights.shape), np.zeros(model.lexicon_weights.shape)
        for c in range(k):
            for f in words.features:
                letters[:, c] += np.bincount(f, by_letter[:, c], minlength=len(letters))
            listed[:, c] = np.bincount(entries, error[:, c], minlength=len(listed))
        for t, gradient, square in zip(tables, (letters, listed, seen - pairs), squares, strict=True):
            gradient -= 0.5 * t
            square += gradient**2
            t += (0.2 * gradient / np.sqrt(square)).astype(np.float32)
    return model


def label_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """Language of each text and its words' mean probability for it."""
    found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if not model.languages:
        return found, scores
    emissions, counts, rows = [], [], []

    def settle() -> None:
        if not rows:
            return
        lengths = np.concatenate(counts)
        some = lengths > 0
        lengths, numbers = lengths[some], np.concatenate(rows)[some]
        if len(lengths):
            each, _ = marginals(np.concatenate(emissions), model.transitions, lengths)
            votes = np.add.reduceat(each, np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
            for i, best, vote in zip(numbers.tolist(), votes.argmax(axis=1).tolist(), votes.max(axis=1).tolist(), strict=True):
                found[i], scores[i] = model.languages[best], min(vote, 1.0)
        emissions.clear(), counts.clear(), rows.clear()

    at = 0
    while at < len(texts):
        end, chars = at, 0
        while end < len(texts) and (end == at or chars + len(texts[end]) <= SCORED_CHARS):
            chars += len(texts[end])
            end += 1
        codes, begin = to_codes(texts[at:end])
        words = split_words(codes)
        emissions.append(model.emissions(words))
        counts.append(np.bincount(np.searchsorted(begin, words.at, side="right") - 1, minlength=end - at))
        rows.append(np.arange(at, end))
        if sum(map(len, emissions)) >= LABELLED_WORDS:
            settle()
        at = end
    settle()
    return found, scores


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language of a text and its score."""

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, scores = label_texts(model, batch.fillna("").tolist())
            yield pd.DataFrame({"lang": found, "score": scores})

    label.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(label, RESULT)(text)


def train(docs: DataFrame) -> LanguageModel:
    """Fit the model on a sample of ``docs`` (``text``, ``lang``), equal for all languages."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, SAMPLE_DOCUMENTS / n).otherwise(share)
    draw = F.xxhash64("text")
    words = word_array(F.col("text"))
    chosen = labelled.where(F.pmod(draw, F.lit(1 << 30)) < share * (1 << 30)).select("lang", words.alias("words"), draw.alias("draw"))
    first = 1 + F.pmod("draw", F.greatest(F.size("words") - SAMPLE_WORDS, F.lit(1)))
    rows = (
        chosen.select("lang", F.array_join(F.slice("words", first.cast("int"), SAMPLE_WORDS), " ").alias("text"))
        .distinct()
        .orderBy("lang", "text")
        .limit(2 * SAMPLE_DOCUMENTS * max(len(counts), 1))
        .collect()
    )
    rows = [r for r in rows if any(map(str.isalpha, r["text"]))]
    if not rows:
        none = np.zeros((0, 0), dtype=np.float32)
        return LanguageModel([], none, np.zeros(0, np.uint64), none, none)
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def run_word_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()).select("text", "lang"))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
