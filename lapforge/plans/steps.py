"""Each step of the enrichment on its own, over a landing folder.

These expose the intermediate results a data team checks when a number in the
lap table looks wrong: which laps were selected, how a lap was numbered and
flagged, which weather sample it took, how names were normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapforge import lookups
from lapforge.functions import compound_normalized, ns_to_seconds, track_id
from lapforge.operators import asof, filters
from lapforge.operators.circuits import attach_circuits
from lapforge.plans.enrich import enriched_from_folder, scheduled_records
from lapforge.plans.sql import enriched_query, scanned_query, scheduled_query
from lapforge.schemas import LAP_DURATIONS, WEATHER_MEASURES
from lapforge.sources import read_inputs, read_laps, read_schedule, read_weather, table_path


def _laps(spark: SparkSession, folder: str) -> DataFrame:
    return read_laps(spark, table_path(folder, "lap_timing"))


def _schedule(spark: SparkSession, folder: str) -> DataFrame:
    return read_schedule(spark, table_path(folder, "event_schedule"))


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_weather(spark, table_path(folder, "session_weather"))


def run_scan_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar read with its declared schema."""
    return _schedule(spark, folder)


def run_scan_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Lap records read with their declared schema, NaN as NULL."""
    return _laps(spark, folder)


def run_scan_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather samples read with their declared schema, all five measures present."""
    return _weather(spark, folder)


SCAN_LAPS_SQL = scanned_query("SELECT * FROM l")


def run_conventional_events(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows of conventional format, repeats kept."""
    return filters.conventional_events(_schedule(spark, folder))


CONVENTIONAL_EVENTS_SQL = "SELECT * FROM event_schedule WHERE EventFormat = 'conventional'"


def run_season_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Race lap records of the default seasons."""
    return filters.season_filter(_laps(spark, folder))


SEASON_FILTER_SQL = scanned_query("SELECT * FROM l WHERE season IN (2023, 2024) AND session_type = 'R'")


def run_scheduled_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Race lap records of conventional weekends."""
    return filters.scheduled_laps(_laps(spark, folder), _schedule(spark, folder))


SCHEDULED_LAPS_SQL = scanned_query(
    """
SELECT * FROM l WHERE session_type = 'R' AND (season, event_name) IN (
    SELECT (season, EventName) FROM event_schedule WHERE EventFormat = 'conventional')
"""
)


def run_valid_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Lap records with a plausible lap time."""
    return filters.valid_laps(_laps(spark, folder))


VALID_LAPS_SQL = scanned_query("SELECT * FROM l WHERE LapTime / 1e9 > 30 AND LapTime / 1e9 < 300")


def run_clean_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched laps without outliers."""
    return filters.clean_laps(enriched_from_folder(spark, folder))


CLEAN_LAPS_SQL = enriched_query("SELECT * FROM e WHERE NOT is_outlier")


def run_duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Lap and sector durations and the lap clock in seconds."""
    laps = _laps(spark, folder)
    return laps.select("lap_seq", *[ns_to_seconds(c).alias(c) for c in LAP_DURATIONS])


DURATION_SECONDS_SQL = """
SELECT lap_seq, LapTime / 1e9 AS LapTime, Sector1Time / 1e9 AS Sector1Time,
       Sector2Time / 1e9 AS Sector2Time, Sector3Time / 1e9 AS Sector3Time, Time / 1e9 AS Time
FROM lap_timing
"""


def run_track_id(spark: SparkSession, folder: str) -> DataFrame:
    """Track id of every distinct event name in the lap records."""
    names = _laps(spark, folder).select("event_name").distinct()
    return names.select("event_name", track_id("event_name").alias("track_id"))


def run_compound_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised compound of every distinct compound spelling, NULL included."""
    spellings = _laps(spark, folder).select("Compound").distinct()
    return spellings.select("Compound", compound_normalized("Compound").alias("compound_normalized"))


COMPOUND_NORMALIZED_SQL = """
SELECT Compound,
    CASE Compound WHEN 'SOFT' THEN 'soft' WHEN 'MEDIUM' THEN 'medium' WHEN 'HARD' THEN 'hard'
        WHEN 'INTERMEDIATE' THEN 'intermediate' WHEN 'WET' THEN 'wet' WHEN 'UNKNOWN' THEN 'unknown'
        ELSE 'unknown' END AS compound_normalized
FROM (SELECT DISTINCT Compound FROM lap_timing)
"""


def run_circuit_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Circuit details for every selected race weekend."""
    weekends = (
        filters.scheduled_laps(_laps(spark, folder), _schedule(spark, folder))
        .select("season", "event_name")
        .distinct()
        .withColumn("track_id", track_id("event_name"))
    )
    return attach_circuits(weekends).select(
        "season", "event_name", "track_id", "pit_loss_time", "track_length_km"
    )


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return scheduled_records(_laps(spark, folder), _schedule(spark, folder))


def run_stint_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each selected race lap within its driver's stint."""
    return _records(spark, folder).select("lap_seq", "stint_lap")


STINT_LAP_SQL = scheduled_query(
    "SELECT lap_seq, CASE WHEN Driver IS NOT NULL AND Stint IS NOT NULL THEN CAST(rn AS BIGINT) END AS stint_lap FROM s"
)


def run_safety_car_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Safety-car flag of each selected race lap."""
    return _records(spark, folder).select("lap_seq", "is_safety_car")


SAFETY_CAR_FLAG_SQL = scheduled_query(
    "SELECT lap_seq, coalesce(Driver IS NOT NULL AND fcnt = 5 AND lt > fmed * CAST(1.2 AS DOUBLE), false) AS is_safety_car FROM s"
)


def run_outlier_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier flag of each selected race lap."""
    return _records(spark, folder).select("lap_seq", "is_outlier")


OUTLIER_FLAG_SQL = scheduled_query(
    "SELECT lap_seq, coalesce(Driver IS NOT NULL AND drows >= 5 AND lt > dmed * CAST(2.0 AS DOUBLE), false) AS is_outlier FROM s"
)


def run_weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Weather sample in force at the end of each selected race lap."""
    schedule, laps, weather = read_inputs(spark, folder)
    selected = filters.scheduled_laps(laps, schedule).select(
        "lap_seq", "season", "event_name", "session_type", "Time"
    )
    wx = filters.season_filter(weather, None, lookups.RACE_SESSION)
    joined = asof.weather_asof(selected, wx)
    return joined.select("lap_seq", *WEATHER_MEASURES)


WEATHER_ASOF_SQL = scheduled_query(
    "SELECT lap_seq, AirTemp, TrackTemp, Humidity, WindSpeed, Rainfall FROM lapwx"
)


def run_fuel_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel estimate of each enriched lap with its stint position."""
    return enriched_from_folder(spark, folder, lap_columns=()).select("lap_seq", "stint_lap", "fuel_estimate")


FUEL_ESTIMATE_SQL = enriched_query("SELECT lap_seq, stint_lap, fuel_estimate FROM e")

