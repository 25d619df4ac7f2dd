"""Mixing sources to target weights with a limit on repetition.

Each source asks for its share of the mix by weight. A source that would have
to repeat its documents more than ``max_epochs`` times is clamped there, and
the excess is shared among the others by weight until none is above its limit.
Documents are then taken whole as often as the target allows, and once more in
a seeded order until the target is met; the last document of that order is cut
so that the words taken add up to the target.

Results for odd rows: a NULL text has size 0 and is never taken; documents
without a source form one source of their own, ordered last; repeated rows
count each; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import stored, table, without, word_count

MAX_EPOCHS = 3
# Parts into which the seeded order of a source is cut to find where its target falls.
ORDER_BUCKETS = 1024


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in code-point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % 3 + 1)


def source_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Water-filling over one row per source (``source``, ``source_size``, ``weight``).

    Sources are ordered by how much of the mix per unit of weight they can
    stand. The clamped ones come first; the level the rest shares is what
    remains of the mix over the weight that remains.
    """
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * float(max_epochs)
    return (
        sources.withColumn("ratio", limit / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
            / F.sum("weight").over(onwards),
        )
        .withColumn("clamped", F.col("level") >= F.col("ratio"))
        .withColumn("shared", F.max(F.when(~F.col("clamped"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("clamped"), limit).otherwise(F.col("shared") * F.col("weight")).alias("target"),
        )
    )


def _place(seed: int) -> Column:
    """Place of a document in the seeded order of its source, led by the part of the order it lies in."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    return F.struct(F.pmod(key, F.lit(ORDER_BUCKETS)).alias("bucket"), key.alias("key"), "doc_id", "size")


def mix(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source``, ``size``) plus ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words the mix takes of a document: whole
    repetitions, and for one document per source possibly a part. Rows that
    share ``doc_id`` and ``size`` stand at one place and take equal parts.

    Only ids and sizes are shuffled and sorted, to find where each source's
    order is cut; the documents themselves are read once and stay where they are.
    """
    docs = without(docs, "source_size", "target", "taken")
    places = docs.select("source", "size", _place(seed).alias("place"))
    parts = stored(
        places.groupBy("source", F.col("place.bucket").alias("bucket")).agg(F.sum("size").alias("part")), "mixing-parts"
    )
    sources = parts.groupBy("source").agg(F.sum("part").alias("source_size"))
    targets = source_targets(cycled_weights(sources), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("__whole", whole.cast("long")).withColumn(
        "__rest", F.round(F.col("target") - F.col("__whole") * F.col("source_size")).cast("long")
    )
    # The part of the seeded order in which the remainder of the target is met.
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = parts.withColumn("before", F.coalesce(F.sum("part").over(upto), F.lit(0).cast("long")))
    t, r = targets.alias("t"), running.alias("r")
    cut_parts = (
        t.join(r, F.expr("t.source <=> r.source AND r.before <= t.__rest"))
        .groupBy(F.col("t.source").alias("__source"), "source_size", "target", "__whole", "__rest")
        .agg(F.max(F.struct("r.bucket", "r.before")).alias("part"))
    )
    cut_parts = stored(cut_parts, "mixing-cut-parts")
    # The place within that part, and what is left for the rows that stand there.
    of_source = ["__source", "source_size", "target", "__whole"]
    here = F.col("source").eqNullSafe(F.col("__source")) & (F.col("place.bucket") == F.col("part.bucket"))
    earlier = Window.partitionBy("__source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        places.join(cut_parts, here)
        .groupBy(*of_source, (F.col("__rest") - F.col("part.before")).alias("left"), "place")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("left", F.col("left") - F.coalesce(F.sum("words").over(earlier), F.lit(0).cast("long")))
        .where("left >= 0")
        .groupBy(*of_source)
        .agg(F.max(F.struct("place", F.floor(F.col("left") / F.col("rows")).alias("share"))).alias("__cut"))
    )
    cuts = stored(cuts, "mixing-cuts")
    place = _place(seed)
    extra = F.when(place < F.col("__cut.place"), F.col("size")).when(
        place == F.col("__cut.place"), F.least("size", "__cut.share")
    )
    return (
        docs.join(cuts, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("taken", (F.col("__whole") * F.col("size") + F.coalesce(extra, F.lit(0))).cast("long"))
        .drop("__source", "__whole", "__cut")
    )


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of a corpus folder."""
    docs = table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
