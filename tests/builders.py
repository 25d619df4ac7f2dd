"""Small hand-built inputs for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapforge.schemas import LAP_SCHEMA, SCHEDULE_SCHEMA, WEATHER_SCHEMA

NS = 1_000_000_000
BASE = dt.datetime(2024, 3, 2, 15, 0)


def schedule(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (season, EventName, EventFormat)."""
    full = [
        (s, 1, "Land", "Town", f"OFFICIAL {n}", BASE, n, f, "Practice 1", None, None, "Qualifying", "Race")
        for s, n, f in rows
    ]
    return spark.createDataFrame(full, SCHEDULE_SCHEMA)


def laps(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """rows: dicts with any lap columns; LapTime/Time given in seconds (None allowed)."""
    out = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in LAP_SCHEMA.fields}
        rec.update(
            lap_seq=i + 1,
            season=2024,
            event_name="Monaco Grand Prix",
            session_type="R",
            Driver="AAA",
            Team="Team A",
            LapNumber=float(i + 1),
            Stint=1.0,
            Compound="SOFT",
            ingested_at=BASE,
            LapStartDate=BASE,
        )
        rec.update(r)
        for c in ("LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "Time"):
            if r.get(c) is not None:
                rec[c] = int(round(r[c] * NS))
        out.append(tuple(rec[f.name] for f in LAP_SCHEMA.fields))
    return spark.createDataFrame(out, LAP_SCHEMA)


def weather(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """rows: dicts; Time in seconds (None allowed)."""
    out = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in WEATHER_SCHEMA.fields}
        rec.update(
            sample_id=i + 1,
            season=2024,
            event_name="Monaco Grand Prix",
            session_type="R",
            wx_seq=i,
            AirTemp=20.0,
            TrackTemp=30.0,
            Humidity=50.0,
            WindSpeed=1.0,
            Rainfall=False,
        )
        rec.update(r)
        if rec["Time"] is not None:
            rec["Time"] = int(round(rec["Time"] * NS))
        out.append(tuple(rec[f.name] for f in WEATHER_SCHEMA.fields))
    return spark.createDataFrame(out, WEATHER_SCHEMA)
