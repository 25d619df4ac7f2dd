"""Publishing the lap table: Parquet folders and session-catalog tables.

The lap table is written once, as Snappy Parquet partitioned by season; the
catalog table ``laps`` is an external table over that folder, so publishing
never copies the data a second time. Views defined over ``laps`` (the race
summary) keep working when the table is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapforge.operators.circuits import CIRCUITS_SCHEMA, circuits_frame
from lapforge.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA


class MissingTableError(LookupError):
    """A catalog table the job reads does not exist."""


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def write_laps_parquet(laps: DataFrame, path: str, seasons: Iterable[int] | None = None) -> str:
    """Write laps partitioned by season with Snappy compression; returns the path.

    Without ``seasons`` the folder is replaced whole: seasons absent from
    ``laps`` disappear. With ``seasons`` only those season partitions are
    replaced and every other partition stays as it was.
    """
    # Lap order inside each file keeps row-group statistics tight for readers
    # that filter on event, session or driver.
    ordered = laps.select(*ENRICHED_COLUMNS).sortWithinPartitions(
        "season", "event_name", "session_type", "Driver", "LapNumber"
    )
    writer = ordered.write.mode("overwrite").option("compression", "snappy")
    if seasons is None:
        writer = writer.option("partitionOverwriteMode", "static")
    else:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("season").parquet(path)
    return path


def read_laps_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The published lap table of a folder, with its declared schema (empty folders included)."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path).select(*ENRICHED_COLUMNS)


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def replace_laps_table(
    spark: SparkSession, path: str, name: str = "laps", database: str | None = None
) -> str:
    """Drop and recreate the catalog table over a published lap folder."""
    table = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({ddl(ENRICHED_SCHEMA)}) USING parquet "
        f"PARTITIONED BY (season) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def read_laps_table(spark: SparkSession, name: str = "laps", database: str | None = None) -> DataFrame:
    """The catalog lap table; raises MissingTableError when it does not exist."""
    full = f"{database}.{name}" if database else name
    if not spark.catalog.tableExists(full):
        raise MissingTableError(f"table {full} does not exist; run the ingest first")
    return spark.table(qualified(name, database)).select(*ENRICHED_COLUMNS)


def write_circuits_table(
    spark: SparkSession,
    path: str,
    name: str = "circuits",
    database: str | None = None,
    rows: list[tuple[str, int, float]] | None = None,
) -> str:
    """Replace the circuits dimension (every listed track, raced or not) as
    Parquet at ``path`` and point the catalog table at it."""
    circuits_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
    table = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl(CIRCUITS_SCHEMA)}) USING parquet LOCATION '{path}'")
    return table


RACE_SUMMARY_VIEW = """
SELECT season, track_id, event_name,
       COUNT(*) AS total_laps,
       AVG(LapTime) AS avg_lap,
       MIN(LapTime) AS fastest_lap,
       SUM(CAST(is_safety_car AS BIGINT)) AS sc_laps
FROM {laps}
GROUP BY season, track_id, event_name
ORDER BY season DESC, event_name
"""


def create_race_summary_view(
    spark: SparkSession, name: str = "race_summary", laps: str = "laps", database: str | None = None
) -> str:
    """Create or replace the race-summary view over the catalog lap table."""
    view = qualified(name, database)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {RACE_SUMMARY_VIEW.format(laps=qualified(laps, database))}")
    return view
