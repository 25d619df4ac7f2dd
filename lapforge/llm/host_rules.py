"""Text quality rules with verdicts shared across a host.

Every document is measured by plain text rules. Their failures are summed per
host (the ``source`` column), each host's failure rate is shrunk towards the
corpus rate with a beta prior fitted to all hosts, and hosts whose shrunk rate
is too high lose all their documents.

Results for odd rows: a NULL or empty text has no words and fails; documents
without a host are judged by their own text alone; repeated rows are judged
alike; an empty table gives an empty result. Columns of the input named like a
result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import bind, stored, table, word_array

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A host is refused when more than half of its documents are expected to fail.
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered_words(starts: Column) -> Column:
    """Words covered by windows starting at the sorted positions ``starts``."""
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        zero,
        lambda acc, p: F.struct(
            (acc["covered"] + p + WINDOW_WORDS - F.greatest(p, acc["end"])).alias("covered"),
            (p + WINDOW_WORDS).alias("end"),
        ),
        lambda acc: acc["covered"],
    )


def _repeated_words(words: Column) -> Column:
    """Words lying in a five-word window that occurs at least twice in the text."""
    n = F.size(words)
    hashes = F.transform(
        F.sequence(F.lit(0), n - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]),
    )

    def starts(ordered: Column) -> Column:
        def twin(x: Column, j: Column) -> Column:
            same_before = F.get(ordered, j - 1)["hash"] == x["hash"]
            same_after = F.get(ordered, j + 1)["hash"] == x["hash"]
            return F.coalesce(same_before, F.lit(False)) | F.coalesce(same_after, F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, twin), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        repeated = bind(F.array_sort(pairs), lambda ordered: _covered_words(starts(ordered)))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated).otherwise(0)

    return F.when(n > WINDOW_WORDS, bind(hashes, count)).otherwise(0)


def text_measures(text: Column) -> Column:
    """Struct of the rule measures of one text."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != "")

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return bind(word_array(text), measures)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the rule measures of each text and whether the text itself fails."""
    measured = docs.withColumn("__measures", text_measures(F.col("text")))
    measured = measured.withColumns({m: F.col("__measures")[m] for m in MEASURES}).drop("__measures")
    return measured.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk with a beta prior fitted to all hosts.

    The prior's mean is the corpus failure rate; its strength follows from how
    much host rates differ beyond what chance explains (method of moments).
    """
    hosts = (
        measured.where(F.col("source").isNotNull())
        .groupBy(F.col("source").alias("host"))
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    )
    hosts = stored(hosts, "host-failures")
    corpus = hosts.agg(
        F.sum("n").alias("all_docs"),
        F.count("*").alias("n_hosts"),
        (F.sum("failures") / F.sum("n")).alias("mean"),
        F.sum(F.col("failures") * F.col("failures") / F.col("n")).alias("squares"),
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    between = (
        F.col("squares") / F.col("all_docs")
        - F.col("mean") * F.col("mean")
        - noise * F.col("n_hosts") / F.col("all_docs")
    )
    strength = F.when(
        between > 0, F.greatest(noise / between - 1, F.lit(1.0))
    ).otherwise(F.col("all_docs").cast("double"))
    prior = corpus.select("mean", strength.alias("strength")).first()
    mean, weight = F.lit(prior["mean"]), F.lit(prior["strength"])
    return hosts.withColumn("host_failure_rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))


def judge(measured: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Measured documents with their host's failure rate and the verdict ``kept``."""
    rates = verdicts.select(F.col("host").alias("__host"), F.col("host_failure_rate").alias("__rate"))
    return (
        measured.join(rates, F.col("source") == F.col("__host"), "left")
        .withColumn("host_failure_rate", F.col("__rate"))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.coalesce(F.col("__rate"), F.lit(0.0)) <= MAX_HOST_FAILURE_RATE),
        )
        .drop("__host", "__rate")
    )


def run_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document of a corpus folder."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(with_measures(docs).drop("text"), "host-rules")
    return judge(measured, host_verdicts(measured)).select(
        "doc_id", *MEASURES, "base_failed", "kept", "source", "host_failure_rate"
    )
