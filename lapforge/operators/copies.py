"""Collapse re-sent copies of a record before shuffling, and restore them after.

Landed feeds re-send records; copies share their record id and every column.
Counting copies in a partial aggregation combines them on the map side, so a
record sent millions of times travels through every shuffle as one row with a
weight. ``expand_copies`` regenerates the copies at the end with two bounded
generators, so no task ever materialises an array longer than ``chunk``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
COPY_INDEX = "_copy"


def collapse_copies(df: DataFrame, weight: str = COPIES) -> DataFrame:
    """One row per distinct record with the number of rows that carried it.

    Grouping on every column keeps the aggregation buffer a single counter, so
    Spark plans a hash aggregation with a map-side partial step (a per-column
    ``any_value`` over strings would force a sort-based aggregation). Two rows
    that share a record id but differ anywhere stay two records.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


def expand_copies(
    df: DataFrame, weight: str = COPIES, index: str = COPY_INDEX, chunk: int = 1 << 16
) -> DataFrame:
    """Repeat each row ``weight`` times, numbering the copies 0, 1, … in ``index``."""
    w = F.col(weight).cast("long")
    n_chunks = F.floor((w + F.lit(chunk - 1)) / F.lit(chunk)).cast("long")
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    start = F.col("_chunk") * F.lit(chunk)
    stop = F.least(start + F.lit(chunk), w) - 1
    return chunked.withColumn(index, F.explode(F.sequence(start, stop))).drop("_chunk")
