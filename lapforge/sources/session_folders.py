"""Lap archives landed as one folder per session.

A session's files lie in ``season=<year>/event_name=<name>/session_type=<type>`` and do
not repeat these three. Names may hold any character, so folders spell them with ASCII
letters, digits and ``.-_``, with ``+`` for a space and ``~XX`` for every other byte of
their UTF-8 form; a lone ``~`` is the empty name. Files may lack columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.schemas import LAP_REQUIRED, LAP_SCHEMA, SESSION_KEY
from lapforge.sources.readers import MissingColumnsError, conform

EMPTY = "~"
# Folders named in an error; all are in ``lacking_folders``.
NAMED_FOLDERS = 10


def folder_value(name: Column) -> Column:
    """A session name as part of a folder's name."""
    escaped = F.replace(F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), F.lit("%"), F.lit("~"))
    return F.when(name == "", EMPTY).otherwise(escaped)


def _session_name(path: Column, key: str) -> Column:
    value = F.regexp_extract(path, f"/{key}=([^/]*)/", 1)
    return F.when(value == EMPTY, "").otherwise(F.url_decode(F.replace(value, F.lit("~"), F.lit("%"))))


def lacking_folders(spark: SparkSession, root: str, required: Iterable[str] = LAP_REQUIRED) -> DataFrame:
    """Folders with a file that lacks a required column, and the columns it lacks.

    Only the footers of the Parquet files leave the scan.
    """
    needed = [c for c in required if c not in SESSION_KEY]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lacking = [sorted(set(needed) - set(pq.read_schema(pa.BufferReader(f)).names)) for f in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lacking, pa.list_(pa.string()))], names=["folder", "lacking"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    # A file ends with its footer, the footer's length in four bytes, and a mark of four.
    low_first = F.hex(F.substring("content", -8, 4))
    length = F.conv(F.concat(*[F.substring(low_first, i, 2) for i in (7, 5, 3, 1)]), 16, 10).cast("int")
    footer = F.expr("substring(content, -(size + 8))")
    tails = files.withColumn("size", length).select(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"), footer.alias("footer"))
    found = tails.mapInArrow(check, "folder string, lacking array<string>")
    return found.where(F.size("lacking") > 0).distinct()


def read_session_folders(spark: SparkSession, root: str) -> DataFrame:
    """All sessions of an archive as one table of lap records, as ``read_laps`` gives it.

    Raises MissingColumnsError when a folder lacks a required column. Other columns that
    a folder lacks are NULL in its rows.
    """
    lacking = lacking_folders(spark, root).limit(NAMED_FOLDERS).collect()
    if lacking:
        named = "; ".join(f"{r['folder']} lacks {', '.join(r['lacking'])}" for r in lacking)
        raise MissingColumnsError(f"session folders without required columns: {named}")
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(root)
    path = F.col("_metadata.file_path")
    keyed = files.select(
        "*",
        F.regexp_extract(path, "/season=([^/]*)/", 1).cast("int").alias("season"),
        _session_name(path, "event_name").alias("event_name"),
        _session_name(path, "session_type").alias("session_type"),
    )
    laps = conform(keyed, LAP_SCHEMA, LAP_REQUIRED, source="session folders")
    declared = [f.name for f in LAP_SCHEMA.fields]
    return laps.select(*declared, *[c for c in laps.columns if c not in declared])
