"""The ingest job: enrich, publish, and keep the published lap table current.

``season_ingest`` writes the enriched lap table to a folder of its own and then
switches readers to it in one step (see ``sinks.releases``), so until the end they
see what the last finished run published. Every finished step is recorded in a
small progress log: a run stopped at any point resumes where it stopped and ends in
the same state as an uninterrupted run, and seasons that are no longer selected
disappear.

``upsert_sessions`` merges newly landed lap records: it recomputes only the
sessions the batch touches, from all landed records of those sessions, and
rewrites only the seasons that hold them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.functions import ns_to_seconds, plausible_lap
from lapforge.operators.circuits import CIRCUITS_SCHEMA
from lapforge.operators.filters import scheduled_laps, season_filter
from lapforge.plans.enrich import (
    enrich_laps,
    enriched_from_folder,
    invalid_sessions,
    landing_problems,
    malformed_records,
)
from lapforge.schemas import ENRICHED_SCHEMA, SESSION_KEY
from lapforge.session import checkpoint_root, materialize, scratch_path, stored
from lapforge.sources import read_inputs
from lapforge.sinks import (
    create_race_summary_view,
    publish_run,
    read_laps_parquet,
    read_laps_table,
    replace_laps_table,
    run_folder,
    write_laps_parquet,
)

K = list(SESSION_KEY)


@dataclass(frozen=True)
class IngestResult:
    """What a run published: its lap folder and the view that shows it, or nothing."""

    published: bool
    laps_path: str
    laps_table: str | None
    seasons: tuple[int, ...]


class ProgressLog:
    """Steps a run has finished, recorded as one tiny JSON file per step."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def done(self) -> set[str]:
        try:
            rows = self.spark.read.json(f"{self.folder}/*").select("step").collect()
        except AnalysisException:
            return set()
        return {r["step"] for r in rows}

    def mark(self, step: str) -> None:
        name = hashlib.sha1(step.encode()).hexdigest()[:16]
        self.spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("overwrite").json(
            f"{self.folder}/{name}"
        )


def has_enriched_rows(
    laps: DataFrame, schedule: DataFrame, seasons: Iterable[int] | None = None
) -> bool:
    """Whether the enrichment would keep any lap, without running its windows: some
    selected lap has a plausible time. ``laps`` holds no invalid sessions."""
    selected = scheduled_laps(laps, schedule, lookups.RACE_SESSION, seasons)
    return not selected.where(plausible_lap(ns_to_seconds("LapTime"))).isEmpty()


def run_key(output_path: str, seasons: Iterable[int] | None, run_id: str | None) -> str:
    payload = json.dumps(
        {"out": output_path, "seasons": sorted({int(s) for s in seasons}) if seasons else None, "run": run_id}
    )
    return hashlib.sha1(payload.encode()).hexdigest()[:20]


def season_ingest(
    spark: SparkSession,
    schedule: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    *,
    output_path: str,
    seasons: Iterable[int] | None = None,
    database: str | None = None,
    run_id: str | None = None,
    work_dir: str | None = None,
    quarantine_path: str | None = None,
    problems_path: str | None = None,
    seasons_at_once: int | None = None,
    on_step: Callable[[str], None] | None = None,
) -> IngestResult:
    """Select seasons and conventional weekends, enrich race laps, publish.

    Publishes the views ``laps``, ``circuits`` and ``race_summary`` together. The laps
    lie in a folder of this run below ``output_path``, as Snappy Parquet by season;
    earlier runs' folders stay for queries that still read them. Publishes nothing
    when no lap survives.

    A run that was stopped resumes from its progress log when it is called again with
    the same ``output_path``, ``seasons`` and ``run_id``; once it has finished, the next
    call starts anew from what has landed by then. With ``seasons_at_once`` the laps are
    written that many seasons at a time, so less is lost by a stop, at the price of one
    more pass over the landed laps for each part. ``on_step`` is called after each
    recorded step. With ``quarantine_path``, every landed lap row left out is written
    there with the reason, apart from the lap table; with ``problems_path``, every
    session that malformed records cost its laps or its weather (``landing_problems``).
    """
    seasons = sorted({int(s) for s in seasons}) if seasons is not None else None
    work = work_dir or f"{checkpoint_root(spark)}/lapforge/ingest/{run_key(output_path, seasons, run_id)}"
    runs = ProgressLog(spark, f"{work}/runs")
    number = len(runs.done())
    run = hashlib.sha1(f"{work}/{number}".encode()).hexdigest()[:16]
    folder = run_folder(output_path, run)
    log = ProgressLog(spark, f"{work}/run-{number}/progress")
    done = log.done()

    def step(name: str) -> None:
        log.mark(name)
        done.add(name)
        if on_step:
            on_step(name)

    # The landed laps are searched for malformed records once; every later step uses what was found.
    searched = laps if problems_path else season_filter(laps, seasons)
    malformed = stored(malformed_records(searched), f"{work}/run-{number}/malformed")
    invalid = stored(invalid_sessions(malformed), f"{work}/run-{number}/invalid")
    sound = laps.join(invalid, K, "left_anti").select(*laps.columns)

    if "selected" not in done:
        if not has_enriched_rows(sound, schedule, seasons):
            runs.mark(f"run-{number}")
            return IngestResult(False, folder, None, ())
        step("selected")
    for part in _season_parts(laps, seasons, seasons_at_once):
        name = "laps" if part is None else f"laps {part}"
        if name not in done:
            # A part half written by a stopped attempt is replaced.
            enriched = enrich_laps(sound, schedule, weather, seasons=part, drop_invalid=False)
            write_laps_parquet(enriched, folder, seasons=part)
            step(name)

    if quarantine_path and "quarantine" not in done:
        from lapforge.plans.quality import dropped_laps, write_quarantine

        write_quarantine(dropped_laps(laps, schedule), quarantine_path)
        step("quarantine")

    if problems_path and "problems" not in done:
        landing_problems(malformed, schedule, weather).write.mode("overwrite").parquet(problems_path)
        step("problems")

    written = tuple(sorted(r["season"] for r in read_laps_parquet(spark, folder).select("season").distinct().collect()))
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    publish_run(spark, output_path, run, written, database)
    runs.mark(f"run-{number}")
    return IngestResult(True, folder, f"`{database}`.`laps`" if database else "`laps`", written)


def _season_parts(laps: DataFrame, seasons: list[int] | None, at_once: int | None) -> list[list[int] | None]:
    """Seasons to write together; None stands for all that landed."""
    if at_once is None:
        return [seasons]
    landed = seasons or sorted(r["season"] for r in laps.select("season").distinct().collect())
    return [landed[i : i + at_once] for i in range(0, len(landed), at_once)]


def upsert_sessions(
    spark: SparkSession,
    landed_laps: DataFrame,
    batch: DataFrame,
    schedule: DataFrame,
    weather: DataFrame,
    output_path: str,
    *,
    work_dir: str | None = None,
    table: str | None = None,
) -> tuple[int, ...]:
    """Merge a batch of newly landed lap records into the published lap folder.

    ``landed_laps`` holds every landed record, the batch included. Each session
    the batch touches is recomputed from all of its landed records and
    replaces its earlier rows; seasons without a touched race are not
    rewritten. Applying the same batch again leaves the same state. Returns the
    seasons rewritten.

    The merged seasons are staged in ``work_dir`` and recorded before the
    published folder is touched, so a merge stopped while publishing is
    finished from the staged copy when it is run again with the same
    ``work_dir``, never recomputed from a half-written folder. ``table`` names
    the catalog table over the folder, which then learns of new seasons. To merge
    into what ``season_ingest`` published, give its ``laps_path`` and ``lap_runs``.
    """
    work = work_dir or scratch_path(spark, "upsert")
    log = ProgressLog(spark, f"{work}/progress")
    done = log.done()
    staging = f"{work}/staged"
    if "staged" not in done:
        # Only races are published, so no other session has rows to replace.
        races = batch.where(F.col("session_type") == F.lit(lookups.RACE_SESSION))
        touched = materialize(races.select(*K).distinct(), fallback=work)
        seasons = sorted(r["season"] for r in touched.select("season").distinct().collect())
        log.mark(json.dumps(seasons))
        if not seasons:
            return ()
        recomputed = enrich_laps(
            landed_laps.join(touched, K, "left_semi"), schedule, weather, seasons=seasons
        )
        try:
            current = read_laps_parquet(spark, output_path).where(F.col("season").isin(seasons))
            merged = current.join(touched, K, "left_anti").unionByName(recomputed)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            merged = recomputed
        write_laps_parquet(merged, staging)
        log.mark("staged")
    staged = read_laps_parquet(spark, staging)
    seasons = sorted(r["season"] for r in staged.select("season").distinct().collect())
    touched_seasons = {s for step in log.done() if step.startswith("[") for s in json.loads(step)}
    if "published" not in done:
        if seasons:
            write_laps_parquet(staged, output_path, seasons=seasons)
        for season in sorted(touched_seasons - set(seasons)):
            # No lap of the season is left: its partition becomes empty.
            staged.drop("season").limit(0).write.mode("overwrite").parquet(f"{output_path}/season={season}")
        log.mark("published")
    if table:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    return tuple(sorted(touched_seasons | set(seasons)))


def _fresh_database(spark: SparkSession, location: str) -> str:
    name = "lapforge_" + hashlib.sha1(location.encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _ingest_folder(spark: SparkSession, folder: str) -> str | None:
    """Ingest every season of a landing folder into a fresh publication area; returns its
    database, or None when there was nothing to publish."""
    schedule, laps, weather = read_inputs(spark, folder)
    area = scratch_path(spark, "ingest")
    database = _fresh_database(spark, f"{area}/catalog")
    result = season_ingest(
        spark, schedule, laps, weather, output_path=f"{area}/laps", database=database, work_dir=f"{area}/work"
    )
    return database if result.published else None


def run_season_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every season of a landing folder and return the published catalog lap table."""
    database = _ingest_folder(spark, folder)
    return read_laps_table(spark, "laps", database) if database else spark.createDataFrame([], ENRICHED_SCHEMA)


def run_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every season of a landing folder and return the circuit list published with it."""
    database = _ingest_folder(spark, folder)
    return spark.table(f"`{database}`.`circuits`") if database else spark.createDataFrame([], CIRCUITS_SCHEMA)


def run_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched laps of a landing folder as partitioned Parquet and read them back."""
    path = scratch_path(spark, "laps")
    write_laps_parquet(enriched_from_folder(spark, folder), path)
    return read_laps_parquet(spark, path)


def run_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the catalog lap table with the enriched laps and read it back through the catalog."""
    area = scratch_path(spark, "table")
    database = _fresh_database(spark, f"{area}/catalog")
    write_laps_parquet(enriched_from_folder(spark, folder), f"{area}/laps")
    replace_laps_table(spark, f"{area}/laps", "laps", database)
    create_race_summary_view(spark, "race_summary", "laps", database)
    return read_laps_table(spark, "laps", database)
