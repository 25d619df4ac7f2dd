"""Combining lap batches that arrive one session at a time."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_session(batch: DataFrame, season: int, event_name: str, session_type: str) -> DataFrame:
    """Add (or overwrite) the session key on a batch landed without it."""
    return batch.withColumns(
        {
            "season": F.lit(int(season)).cast("int"),
            "event_name": F.lit(event_name),
            "session_type": F.lit(session_type),
        }
    )


def union_sessions(batches: Iterable[DataFrame]) -> DataFrame:
    """Stack session batches by column name, keeping repeated rows; a column
    missing from a batch is NULL there. For many sessions, prefer one scan of a
    folder partitioned by session key, which needs no union at all."""
    frames = list(batches)
    if not frames:
        raise ValueError("no batches to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
