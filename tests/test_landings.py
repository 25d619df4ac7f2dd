"""Archives landed as session folders or as text with malformed records."""

import re

import pytest
from builders import laps, schedule, weather
from pyspark.sql import functions as F

from lapforge.plans.enrich import enrich_laps, landing_problems
from lapforge.plans.quality import lap_gaps
from lapforge.schemas import LAP_REQUIRED, LAP_SCHEMA
from lapforge.sinks import read_laps_parquet, write_laps_parquet
from lapforge.sources import MissingColumnsError, lacking_folders, read_laps, read_session_folders, read_weather
from lapforge.sources.session_folders import folder_value

# Names made up to hold what file systems and addresses treat specially.
NAMES = ["São Paulo Grand Prix", "a/b", "trailing ", " double  space", "", "~", "%2F", "50% + *", "a=b/../c", "日本?#&"]


def test_session_names_come_back_exactly(spark, tmp_path):
    rows = [{"event_name": n, "lap_seq": i, "session_type": "R/1" if i % 2 else ""} for i, n in enumerate(NAMES)]
    landed = laps(spark, rows)
    named = landed.withColumns({k: folder_value(F.col(k)) for k in ("event_name", "session_type")})
    lean = named.drop("Team", "DeletedReason")
    key = ["season", "event_name", "session_type"]
    named.where("lap_seq % 3 = 0").write.partitionBy(*key).parquet(f"{tmp_path}/a")
    lean.where("lap_seq % 3 <> 0").write.mode("append").partitionBy(*key).parquet(f"{tmp_path}/a")
    found = read_session_folders(spark, f"{tmp_path}/a")
    assert found.columns == [f.name for f in LAP_SCHEMA.fields]
    assert {(r.lap_seq, r.event_name, r.session_type, r.Team) for r in found.collect()} == {
        (i, n, "R/1" if i % 2 else "", None if i % 3 else "Team A") for i, n in enumerate(NAMES)
    }


def test_folder_without_a_required_column_is_reported(spark, tmp_path):
    landed = laps(spark, [{"lap_seq": 1}, {"lap_seq": 2, "event_name": "B"}])
    key = ["season", "event_name", "session_type"]
    landed.where("lap_seq = 1").write.partitionBy(*key).parquet(f"{tmp_path}/a")
    landed.where("lap_seq = 2").drop("Stint", "Time").write.mode("append").partitionBy(*key).parquet(f"{tmp_path}/a")
    (lacking,) = lacking_folders(spark, f"{tmp_path}/a", LAP_REQUIRED).collect()
    assert "event_name=B" in lacking.folder and lacking.lacking == ["Stint", "Time"]
    with pytest.raises(MissingColumnsError, match="event_name=B"):
        read_session_folders(spark, f"{tmp_path}/a")


def as_text(df, path, **changed):
    text = df.select([F.col(c).cast("string") for c in df.columns])
    text.withColumns(changed).write.option("ignoreNullFields", "false").json(path)
    return path


def test_malformed_text_costs_only_its_session(spark, tmp_path):
    events = ["Monaco Grand Prix", "Qatar Grand Prix", "Dutch Grand Prix"]
    rows = [{"event_name": e, "LapTime": 90.0, "Time": 90.0 * i, "LapNumber": float(i)} for e in events for i in range(1, 7)]
    cal = schedule(spark, [(2024, e, "conventional") for e in events])
    # One lap number and one temperature that are no numbers, and a missing lap time.
    lap_number = F.when((F.col("event_name") == events[1]) & (F.col("LapNumber") == "3.0"), "n/a").otherwise(F.col("LapNumber"))
    lap_time = F.when(F.col("LapNumber") == "6.0", "NaN").otherwise(F.col("LapTime"))
    landed = read_laps(spark, as_text(laps(spark, rows), f"{tmp_path}/l", LapNumber=lap_number, LapTime=lap_time), "json")
    samples = weather(spark, [{"event_name": e, "Time": t} for e in events for t in (0, 200)])
    air = F.when((F.col("event_name") == events[2]) & (F.col("Time") == "0"), "n/a").otherwise(F.col("AirTemp"))
    wx = read_weather(spark, as_text(samples, f"{tmp_path}/w", AirTemp=air), "json")
    found = enrich_laps(landed, cal, wx).collect()
    assert {(r.event_name, r.AirTemp, r.Rainfall) for r in found} == {(events[0], 20.0, False), (events[2], None, None)}
    assert len(found) == 10
    problems = {(r.event_name, r.problem, r.records) for r in landing_problems(landed, cal, wx).collect()}
    assert problems == {(events[1], "laps left out", 1), (events[2], "weather left out", 1)}


def test_malformed_calendar_entry_costs_its_weekend(spark, tmp_path):
    from lapforge.sources import read_schedule

    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional"), (2024, "Qatar Grand Prix", "conventional")])
    number = F.when(F.col("EventName") == "Qatar Grand Prix", "last").otherwise(F.col("RoundNumber"))
    text = read_schedule(spark, as_text(cal, f"{tmp_path}/s", RoundNumber=number), "json")
    landed = laps(spark, [{"LapTime": 90.0}, {"LapTime": 90.0, "event_name": "Qatar Grand Prix"}])
    wx = weather(spark, [{"Time": 0}])
    assert [r.event_name for r in enrich_laps(landed, text, wx).collect()] == ["Monaco Grand Prix"]
    assert [(r.event_name, r.problem) for r in landing_problems(landed, text, wx).collect()] == [("Qatar Grand Prix", "weekend left out")]


def test_lap_gaps_survive_numbers_out_of_range(spark):
    rows = [{"Driver": d, "LapNumber": n} for d, n in (("A", 1.0), ("A", float("inf")), ("B", 1e19), ("C", 1.0), ("C", 4.0))]
    found = {r.Driver: (r.first_lap, r.last_lap, r.missing) for r in lap_gaps(laps(spark, rows)).collect()}
    assert found == {"A": (1, None, None), "B": (None, None, None), "C": (1, 4, 2)}


def test_ingest_searches_landed_text_for_malformed_records_once(spark, tmp_path, monkeypatch):
    from lapforge.jobs import ingest

    events = ["Monaco Grand Prix", "Qatar Grand Prix", "Dutch Grand Prix"]
    # Made-up laps, one of them landed twice, two without a driver, and an event without a name.
    rows = [{"event_name": e, "lap_seq": 10 * i + n, "LapTime": 90.0, "Time": 90.0 * n, "LapNumber": float(n)} for i, e in enumerate([*events, None]) for n in range(1, 7)]
    rows += [rows[0], {**rows[1], "lap_seq": 91, "Driver": None}, {**rows[1], "lap_seq": 92, "Driver": None}]
    cal = schedule(spark, [(2024, e, "conventional") for e in events])
    # Lap numbers that are no numbers: in one race, in one practice of another, and in the event without a name.
    practice = laps(spark, [{"event_name": events[2], "session_type": "FP1", "lap_seq": 99, "LapNumber": 3.0}])
    spoiled = (F.col("event_name") == events[1]) | F.col("event_name").isNull() | (F.col("session_type") == "FP1")
    number = F.when(spoiled & (F.col("LapNumber") == "3.0"), "n/a").otherwise(F.col("LapNumber"))
    landed = read_laps(spark, as_text(laps(spark, rows).unionByName(practice), f"{tmp_path}/l", LapNumber=number), "json")
    wx = weather(spark, [{"event_name": e, "Time": 0} for e in events])
    expected = enrich_laps(landed, cal, wx)
    plans = []

    def write(enriched, *args, **kwargs):
        plans.append(enriched._jdf.queryExecution().executedPlan().toString())
        return write_laps_parquet(enriched, *args, **kwargs)

    monkeypatch.setattr(ingest, "write_laps_parquet", write)
    result = ingest.season_ingest(
        spark, cal, landed, wx, output_path=f"{tmp_path}/out", work_dir=f"{tmp_path}/work", problems_path=f"{tmp_path}/problems"
    )
    found = read_laps_parquet(spark, result.laps_path)
    assert found.count() == 15 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/problems").exceptAll(landing_problems(landed, cal, wx)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/problems").count() == 3
    assert [len(re.findall(r"FileScan json \[.*\bLapNumber#", plan)) for plan in plans] == [1]
