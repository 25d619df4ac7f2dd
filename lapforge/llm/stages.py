"""The corpus operators as stages that take and return documents.

A stage takes the session, the documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars`` and any others) and the corpus folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm import host_rules, mixing, near_duplicates, packing, personal_data
from lapforge.llm.common import stored, word_count


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with a new text, and ``n_chars`` following it where there is one."""
    lengths = {"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {}
    return docs.withColumns({"text": F.col(text), **lengths}).select(*columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the text rules and whose host does."""
    row = docs.select(F.struct("*").alias("row"), "source", "text")
    # Rows travel with their verdict: without a row key, texts would be measured again for each use.
    measured = stored(host_rules.with_measures(row).select("row", "source", "base_failed"), "measured-texts")
    return host_rules.judge(measured, host_rules.host_verdicts(measured)).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each document."""
    found = near_duplicates.near_duplicates(docs)
    gone = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    again = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = stored(again, "repeated-rows")
    if again.isEmpty():
        return left
    once = left.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    model = personal_data.train(docs.select("doc_id", "text"))
    changed = personal_data.redact(docs, model)
    return _with_text(changed, "text", docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or leave out whole documents so that sources come near their targets."""
    row = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(stored(row, "sized-texts")).where("taken > 0")
    # A part of a document is taken whole or left out, whichever is nearer to the target.
    copies = F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size"))).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids with their place in the training sequences."""
    return packing.pack(docs, packing.ranks_file())
