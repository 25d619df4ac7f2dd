"""Continuous ingest of landed lap records with Structured Streaming.

New lap files in the landing folder are read as a stream. The race records of each
micro-batch, the only ones that can reach the lap table, are first landed in a raw
table, split by session and batch id (overwritten on replay), then the sessions it
touches are recomputed from their records landed so far and merged into the published
lap table (see ``upsert_sessions``). Only the parts of the raw table that hold those
sessions are read.
Late records, even weeks late, simply touch their session again. Optionally a
race summary table is kept current for the seasons each batch touches.

Every side effect of a batch is keyed by its batch id, so when the query
restarts from its checkpoint and replays the last unfinished batch, the
result is the same as if it had run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapforge import lookups
from lapforge.jobs.ingest import ProgressLog, upsert_sessions
from lapforge.plans.reports import race_summary
from lapforge.schemas import LAP_REQUIRED, LAP_SCHEMA, SESSION_KEY
from lapforge.sinks import read_laps_parquet
from lapforge.sources import conform

BATCH = "_batch"
# Sessions are spread over this many parts of the raw table by a hash of their key.
PART = "_part"
PARTS = 4096
# Rows of one part that a batch writes to one file; a part with more is spread over several.
FILE_ROWS = 1_000_000


def lap_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lap records arriving as files in a landing folder, with the declared schema."""
    reader = spark.readStream.schema(LAP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(landing_path), LAP_SCHEMA, LAP_REQUIRED, source="lap stream")


def read_parts(spark: SparkSession, raw_path: str, parts: list[int]) -> DataFrame:
    """The raw records of some parts; the folders of all others are not even listed."""
    return spark.read.option("basePath", raw_path).parquet(*[f"{raw_path}/{PART}={p}" for p in parts])


def land(batch: DataFrame, rows: dict[int, int], batch_id: int, raw_path: str, file_rows: int = FILE_ROWS) -> None:
    """Write a batch to its parts of the raw table; ``rows`` holds the batch's rows per part.

    Each part's rows are brought together first. Otherwise every task would write a file
    of its own to every part, and their number would grow with tasks times parts.
    """
    large = [part for part, n in rows.items() if n > file_rows]
    files = -(-max(rows.values()) // file_rows)
    file = F.when(F.col(PART).isin(large), F.spark_partition_id() % files).otherwise(0)
    batch.withColumn(BATCH, F.lit(batch_id)).repartition(PART, file).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(PART, BATCH).parquet(raw_path)


def summary_path_of(output_path: str) -> str:
    return output_path.rstrip("/") + "_race_summary"


def start_lap_ingest(
    spark: SparkSession,
    landing_path: str,
    schedule: DataFrame,
    weather: DataFrame,
    *,
    output_path: str,
    state_path: str,
    summary_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest; ``state_path`` holds the stream checkpoint,
    the raw landed race records and per-batch merge state."""
    raw_path = f"{state_path}/landed"

    def process(batch: DataFrame, batch_id: int) -> None:
        log = ProgressLog(spark, f"{state_path}/batches/{batch_id}/progress")
        done = log.done()
        races = batch.where(F.col("session_type") == F.lit(lookups.RACE_SESSION))
        batch = races.withColumn(PART, F.pmod(F.xxhash64(*SESSION_KEY), F.lit(PARTS)).cast("int"))
        rows = {r[PART]: r["count"] for r in batch.groupBy(PART).count().collect()}
        if not rows:
            return
        if "landed" not in done:
            land(batch, rows, batch_id, raw_path)
            log.mark("landed")
        landed = read_parts(spark, raw_path, list(rows))
        arrived = landed.where(F.col(BATCH) == F.lit(batch_id))
        seasons = upsert_sessions(
            spark,
            landed.drop(BATCH, PART),
            arrived.drop(BATCH, PART),
            schedule,
            weather,
            output_path,
            work_dir=f"{state_path}/batches/{batch_id}/merge",
        )
        if summary_path and seasons and "summary" not in done:
            laps = read_laps_parquet(spark, output_path).where(F.col("season").isin(list(seasons)))
            race_summary(laps).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "season"
            ).parquet(summary_path)
            log.mark("summary")

    writer = (
        lap_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state_path}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_race_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The race summary kept by the streaming ingest."""
    df = spark.read.parquet(summary_path)
    return df.select(
        "season", "track_id", "event_name", "total_laps", "avg_lap", "fastest_lap", "sc_laps"
    )
