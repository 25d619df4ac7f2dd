"""The enriched lap table: selection, derived columns, flags, circuits, weather.

Plan, per lap record of the selected sessions:

1. Select laps of one session type at conventional weekends (filter pushed to
   the scan, left-semi join to the calendar).
2. Collapse re-sent copies into one weighted record (map-side combine).
3. One shuffle on (session, driver) computes the stint position, the driver
   median and the neighbour values of every record; a row without a driver
   is a group of its own, and a sequence too long for one task is cut into
   chunks whose results are stitched back exactly.
4. Drop implausible lap times. The windows above have already seen them.
5. Join the per-session weather intervals (as-of) and the session validity
   marks; laps of sessions with a malformed record leave here.
6. Regenerate the copies and derive the per-copy columns.

Every group in the plan is a session-and-driver or smaller, so more data means
more groups, not bigger ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.functions import (
    compound_normalized,
    fuel_estimate,
    is_whole_int,
    ns_to_seconds,
    plausible_lap,
    track_id,
    whole_to_int,
)
from lapforge.operators import asof, windows
from lapforge.operators.circuits import attach_circuits
from lapforge.operators.copies import COPIES, COPY_INDEX, collapse_copies, expand_copies
from lapforge.operators.filters import scheduled_laps
from lapforge.schemas import ENRICHED_COLUMNS, LAP_DURATIONS, SESSION_KEY
from lapforge.sources import MALFORMED, read_inputs


def malformed_lap(laps: DataFrame) -> Column:
    """Whether a lap's LapNumber or Stint is not a whole INT or, for text sources, any
    of its values failed to cast."""
    bad = ~is_whole_int("LapNumber") | ~is_whole_int("Stint")
    return bad | F.col(MALFORMED) if MALFORMED in laps.columns else bad


def malformed_records(laps: DataFrame) -> DataFrame:
    """The malformed lap records, with only the columns that ``malformed_lap`` looks at.

    ``invalid_sessions`` and ``landing_problems`` find in them what they find in all laps.
    """
    telling = {*SESSION_KEY, "LapNumber", "Stint", MALFORMED}
    return laps.where(malformed_lap(laps)).select(*[c for c in laps.columns if c in telling])


def invalid_sessions(laps: DataFrame) -> DataFrame:
    """Keys of the sessions that hold a malformed lap record."""
    return laps.where(malformed_lap(laps)).select(*SESSION_KEY).distinct()


def sound_weather(weather: DataFrame) -> DataFrame:
    """Weather samples of the sessions without a malformed sample; the laps of the others
    then have no weather."""
    if MALFORMED not in weather.columns:
        return weather
    spoiled = weather.where(F.col(MALFORMED)).select(*SESSION_KEY).distinct()
    return weather.join(spoiled, list(SESSION_KEY), "left_anti").select(*weather.columns).drop(MALFORMED)


def landing_problems(laps: DataFrame, schedule: DataFrame, weather: DataFrame) -> DataFrame:
    """What malformed records cost: per session and ``problem`` the number of such records.

    'laps left out' and 'weekend left out' mean that the session gives no rows, 'weather
    left out' that its laps have no weather. A calendar entry has no session type.
    """
    found = [(laps.where(malformed_lap(laps)), "laps left out")]
    if MALFORMED in weather.columns:
        found.append((weather.where(F.col(MALFORMED)), "weather left out"))
    if MALFORMED in schedule.columns:
        named = schedule.where(F.col(MALFORMED)).withColumn("event_name", F.col("EventName"))
        found.append((named.withColumn("session_type", F.lit(None).cast("string")), "weekend left out"))
    return reduce(
        DataFrame.unionByName,
        [rows.groupBy(*SESSION_KEY).agg(F.lit(name).alias("problem"), F.count(F.lit(1)).alias("records")) for rows, name in found],
    )


def has_long_sequences(selected: DataFrame, hot_rows: int) -> bool:
    """Whether some (session, driver) holds more than ``hot_rows`` lap rows.

    One pass over four columns with a map-side partial count; it decides
    whether the enrichment plan needs its split path for long sequences.
    """
    counts = (
        selected.where(F.col("Driver").isNotNull())
        .groupBy(*SESSION_KEY, "Driver")
        .count()
        .where(F.col("count") > F.lit(int(hot_rows)))
    )
    return not counts.isEmpty()


def flag_records(
    selected: DataFrame,
    hot_rows: int | None = windows.HOT_SEQUENCE_ROWS,
    chunk_span: int = windows.CHUNK_SPAN,
) -> DataFrame:
    """Collapsed, typed records of selected laps with all window results attached.

    Sequences longer than ``hot_rows`` rows take the chunked window path
    (``windows.driver_windows``); when none exists the plan has no such branch.
    """
    records = collapse_copies(selected.drop(MALFORMED) if MALFORMED in selected.columns else selected)
    records = records.withColumns(
        {
            "LapNumber": whole_to_int("LapNumber"),
            "Stint": whole_to_int("Stint"),
            windows.VALUE: ns_to_seconds("LapTime"),
        }
    )
    if hot_rows is not None and has_long_sequences(selected, hot_rows):
        return windows.driver_windows(records, hot_rows=hot_rows, chunk_span=chunk_span)
    return windows.whole_sequence_windows(records)


# Landed lap columns the enrichment itself reads.
ENRICH_INPUTS = (
    "lap_seq",
    "season",
    "event_name",
    "session_type",
    "Driver",
    "LapNumber",
    "Stint",
    "Compound",
    "LapTime",
    "Time",
)


def _carry(selected: DataFrame, lap_columns: Iterable[str] | None) -> DataFrame:
    """Keep the enrichment's inputs plus ``lap_columns`` (None: every column).

    Copies are collapsed by grouping on every carried column, which Catalyst
    cannot prune afterwards, so naming the columns a report needs is what
    keeps the scan from reading the rest.
    """
    if lap_columns is None:
        return selected
    wanted = set(ENRICH_INPUTS) | set(lap_columns) | {MALFORMED}
    return selected.select(*[c for c in selected.columns if c in wanted])


def enrich_selected(
    selected: DataFrame,
    weather: DataFrame,
    *,
    lap_columns: Iterable[str] | None = None,
    drop_invalid: bool = True,
    circuits: DataFrame | None = None,
    track_names: Mapping[str, str] | None = None,
    compounds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enrich already selected lap records (one session type, chosen weekends).

    ``lap_columns`` names the landed columns to carry besides those the
    enrichment reads (None: all of them).
    """
    selected = _carry(selected, lap_columns)
    flagged = flag_records(selected)
    kept = flagged.where(plausible_lap(windows.VALUE))
    kept = kept.withColumns(
        {
            "is_outlier": windows.outlier_flag(),
            "track_id": track_id("event_name", track_names),
            "compound_normalized": compound_normalized("Compound", compounds),
        }
    )
    kept = attach_circuits(kept, circuits)

    invalid = invalid_sessions(selected) if drop_invalid else None
    context = asof.session_context(asof.weather_steps(sound_weather(weather)), invalid)
    joined = asof.attach_weather(kept, context, clock="Time")

    copies = expand_copies(joined)
    out = copies.withColumns(
        {
            "stint_lap": windows.stint_lap(),
            "is_safety_car": windows.safety_car_flag(),
        }
    ).withColumn("fuel_estimate", fuel_estimate("stint_lap"))
    out = out.withColumns({c: ns_to_seconds(c) for c in LAP_DURATIONS if c in out.columns})
    return out.select(*[c for c in ENRICHED_COLUMNS if c in out.columns])


def enrich_laps(
    laps: DataFrame,
    schedule: DataFrame,
    weather: DataFrame,
    *,
    session_type: str = lookups.RACE_SESSION,
    seasons: Iterable[int] | None = None,
    lap_columns: Iterable[str] | None = None,
    drop_invalid: bool = True,
    circuits: DataFrame | None = None,
    track_names: Mapping[str, str] | None = None,
    compounds: Mapping[str, str] | None = None,
) -> DataFrame:
    """The clean enriched lap table of one session type at conventional weekends.

    ``seasons`` limits the seasons (None: all). Weather is read for the same
    session type only. ``lap_columns`` limits the landed columns carried
    through (None: all), for reports that need only a few.
    """
    selected = scheduled_laps(laps, schedule, session_type, seasons)
    # Weather only of sessions that can meet a selected lap.
    wx = scheduled_laps(weather, schedule, session_type, seasons)
    return enrich_selected(
        selected,
        wx,
        lap_columns=lap_columns,
        drop_invalid=drop_invalid,
        circuits=circuits,
        track_names=track_names,
        compounds=compounds,
    )


def scheduled_records(
    laps: DataFrame, schedule: DataFrame, session_type: str = lookups.RACE_SESSION, **window_options
) -> DataFrame:
    """Selected laps before the lap-time filter, one row per landed row, with
    ``stint_lap``, ``is_safety_car`` and ``is_outlier`` as the enrichment computes them."""
    flagged = flag_records(scheduled_laps(laps, schedule, session_type), **window_options)
    copies = expand_copies(flagged)
    return copies.withColumns(
        {
            "stint_lap": windows.stint_lap(),
            "is_safety_car": windows.safety_car_flag(),
            "is_outlier": windows.outlier_flag(),
            "LapTime": F.col(windows.VALUE),
        }
    ).drop(COPIES, COPY_INDEX, windows.VALUE, *windows.WINDOW_COLUMNS)


def enriched_from_folder(
    spark: SparkSession,
    folder: str,
    session_type: str = lookups.RACE_SESSION,
    lap_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Enriched laps of every season from a landing folder of Parquet tables;
    ``lap_columns`` as in ``enrich_laps``."""
    schedule, laps, weather = read_inputs(spark, folder)
    return enrich_laps(laps, schedule, weather, session_type=session_type, lap_columns=lap_columns)


def run_enriched_laps(spark: SparkSession, folder: str) -> DataFrame:
    """The clean enriched race-lap table over all seasons of a landing folder."""
    return enriched_from_folder(spark, folder)


def run_enriched_qualifying_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying laps of conventional weekends, enriched with the race-lap rules."""
    return enriched_from_folder(spark, folder, session_type="Q")
