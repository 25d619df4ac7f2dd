"""Declared schemas of the three landed inputs and of the published lap table."""

from __future__ import annotations

from pyspark.sql import types as T

SESSION_KEY = ("season", "event_name", "session_type")
WEEKEND_KEY = ("season", "event_name")

# Duration columns of a lap record, landed as BIGINT nanoseconds.
LAP_DURATIONS = ("LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "Time")

WEATHER_MEASURES = ("AirTemp", "TrackTemp", "Humidity", "WindSpeed", "Rainfall")

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("RoundNumber", T.IntegerType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("OfficialEventName", T.StringType()),
        T.StructField("EventDate", T.TimestampNTZType()),
        T.StructField("EventName", T.StringType()),
        T.StructField("EventFormat", T.StringType()),
        T.StructField("Session1", T.StringType()),
        T.StructField("Session2", T.StringType()),
        T.StructField("Session3", T.StringType()),
        T.StructField("Session4", T.StringType()),
        T.StructField("Session5", T.StringType()),
    ]
)
SCHEDULE_REQUIRED = ("season", "EventName", "EventFormat")

LAP_SCHEMA = T.StructType(
    [
        T.StructField("lap_seq", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("Driver", T.StringType()),
        T.StructField("DriverNumber", T.StringType()),
        T.StructField("Team", T.StringType()),
        T.StructField("LapNumber", T.DoubleType()),
        T.StructField("Stint", T.DoubleType()),
        T.StructField("Compound", T.StringType()),
        T.StructField("TyreLife", T.DoubleType()),
        T.StructField("FreshTyre", T.BooleanType()),
        T.StructField("LapTime", T.LongType()),
        T.StructField("Sector1Time", T.LongType()),
        T.StructField("Sector2Time", T.LongType()),
        T.StructField("Sector3Time", T.LongType()),
        T.StructField("Time", T.LongType()),
        T.StructField("LapStartTime", T.LongType()),
        T.StructField("LapStartDate", T.TimestampNTZType()),
        T.StructField("PitInTime", T.LongType()),
        T.StructField("PitOutTime", T.LongType()),
        T.StructField("SpeedI1", T.DoubleType()),
        T.StructField("SpeedI2", T.DoubleType()),
        T.StructField("SpeedFL", T.DoubleType()),
        T.StructField("SpeedST", T.DoubleType()),
        T.StructField("Position", T.DoubleType()),
        T.StructField("TrackStatus", T.StringType()),
        T.StructField("IsPersonalBest", T.BooleanType()),
        T.StructField("Deleted", T.BooleanType()),
        T.StructField("DeletedReason", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
LAP_REQUIRED = (
    "season",
    "event_name",
    "session_type",
    "Driver",
    "LapNumber",
    "Stint",
    "Compound",
    "LapTime",
    "Sector1Time",
    "Sector2Time",
    "Sector3Time",
    "Time",
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("wx_seq", T.LongType()),
        T.StructField("Time", T.LongType()),
        T.StructField("AirTemp", T.DoubleType()),
        T.StructField("Humidity", T.DoubleType()),
        T.StructField("Pressure", T.DoubleType()),
        T.StructField("Rainfall", T.BooleanType()),
        T.StructField("TrackTemp", T.DoubleType()),
        T.StructField("WindDirection", T.IntegerType()),
        T.StructField("WindSpeed", T.DoubleType()),
    ]
)
WEATHER_REQUIRED = ("season", "event_name", "session_type", "Time")

# Columns the enrichment adds, in the order they follow the lap columns.
ENRICHED_ADDED = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("compound_normalized", T.StringType()),
        T.StructField("stint_lap", T.LongType()),
        T.StructField("pit_loss_time", T.LongType()),
        T.StructField("track_length_km", T.DoubleType()),
        T.StructField("fuel_estimate", T.DoubleType()),
        T.StructField("is_safety_car", T.BooleanType()),
        T.StructField("is_outlier", T.BooleanType()),
        T.StructField("AirTemp", T.DoubleType()),
        T.StructField("TrackTemp", T.DoubleType()),
        T.StructField("Humidity", T.DoubleType()),
        T.StructField("WindSpeed", T.DoubleType()),
        T.StructField("Rainfall", T.BooleanType()),
    ]
)


def enriched_lap_fields() -> list[T.StructField]:
    """Fields of the lap part of the published table: durations as seconds, laps as INT."""
    out = []
    for f in LAP_SCHEMA.fields:
        if f.name in LAP_DURATIONS:
            out.append(T.StructField(f.name, T.DoubleType()))
        elif f.name in ("LapNumber", "Stint"):
            out.append(T.StructField(f.name, T.IntegerType()))
        else:
            out.append(T.StructField(f.name, f.dataType))
    return out


ENRICHED_SCHEMA = T.StructType(enriched_lap_fields() + list(ENRICHED_ADDED.fields))
ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)
