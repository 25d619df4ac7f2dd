"""Publishing laps, circuits and race summary together, in one step.

Every ingest writes a folder of its own, ``<path>/run=<name>/season=<year>``, and
adds it to the tables ``lap_runs`` and ``circuit_runs``. What readers use are the
views ``laps``, ``circuits`` and ``race_summary``, which all show the run that the
one-row view ``published_run`` names. Replacing that view is a single change of the
catalog, so a reader finds all of the old run or all of the new one. Folders of
earlier runs stay, and queries already begun on them finish; drop their partitions
and folders when nobody reads them any more.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from lapforge.functions.scalars import sql_literal
from lapforge.operators.circuits import CIRCUITS_SCHEMA, circuits_frame
from lapforge.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from lapforge.sinks.store import create_race_summary_view, ddl, qualified

LAP_RUNS, CIRCUIT_RUNS, POINTER = "lap_runs", "circuit_runs", "published_run"


def run_folder(path: str, run: str) -> str:
    """Where the laps of one run lie below the publication folder."""
    return f"{path.rstrip('/')}/run={run}"


def _point_to(spark: SparkSession, run: str | None, database: str | None) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(POINTER, database)} AS SELECT CAST({sql_literal(run)} AS STRING) AS run"
    )


def _is_table(spark: SparkSession, name: str, database: str | None) -> bool:
    full = f"{database}.{name}" if database else name
    return spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW"


def create_published_views(spark: SparkSession, path: str, database: str | None = None) -> None:
    """The tables of all runs and the views of the published one, where they are missing.

    Until a run is published the views are empty. A plain table in a view's place,
    as ``replace_laps_table`` makes, is dropped; its files stay.
    """
    root = path.rstrip("/")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(LAP_RUNS, database)} ({ddl(ENRICHED_SCHEMA)}, run STRING) "
        f"USING parquet PARTITIONED BY (run, season) LOCATION '{root}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(CIRCUIT_RUNS, database)} ({ddl(CIRCUITS_SCHEMA)}, run STRING) "
        f"USING parquet PARTITIONED BY (run) LOCATION '{root}_circuits'"
    )
    if not spark.catalog.tableExists(f"{database}.{POINTER}" if database else POINTER):
        _point_to(spark, None, database)
    columns = {
        "laps": (LAP_RUNS, ENRICHED_COLUMNS),
        "circuits": (CIRCUIT_RUNS, [f.name for f in CIRCUITS_SCHEMA.fields]),
    }
    for view, (runs, names) in columns.items():
        if _is_table(spark, view, database):
            spark.sql(f"DROP TABLE {qualified(view, database)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified(view, database)} AS "
            f"SELECT {', '.join(f'`{c}`' for c in names)} FROM {qualified(runs, database)} "
            f"WHERE run = (SELECT run FROM {qualified(POINTER, database)})"
        )
    create_race_summary_view(spark, "race_summary", "laps", database)


def publish_run(
    spark: SparkSession, path: str, run: str, seasons: Iterable[int], database: str | None = None
) -> None:
    """Show the run whose laps lie in ``run_folder(path, run)`` to all readers."""
    create_published_views(spark, path, database)
    circuits_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}_circuits/run={run}")
    name, folder = sql_literal(run), run_folder(path, run)
    partitions = " ".join(
        f"PARTITION (run = {name}, season = {int(s)}) LOCATION '{folder}/season={int(s)}'" for s in seasons
    )
    spark.sql(f"ALTER TABLE {qualified(LAP_RUNS, database)} ADD IF NOT EXISTS {partitions}")
    spark.sql(
        f"ALTER TABLE {qualified(CIRCUIT_RUNS, database)} ADD IF NOT EXISTS PARTITION (run = {name}) "
        f"LOCATION '{path.rstrip('/')}_circuits/run={run}'"
    )
    _point_to(spark, run, database)


def published_run(spark: SparkSession, database: str | None = None) -> str | None:
    """Name of the run readers see, or None."""
    pointer = f"{database}.{POINTER}" if database else POINTER
    return spark.table(pointer).first()["run"] if spark.catalog.tableExists(pointer) else None
