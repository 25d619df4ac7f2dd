"""Readers: required columns, NaN, absent measures, text sources with bad values."""

import pytest
from pyspark.sql import functions as F

from lapforge.sources import MALFORMED, MissingColumnsError, read_laps, read_schedule, read_weather, table_path


def test_missing_required_column_fails(spark, tmp_path):
    df = spark.createDataFrame([(2024, "X")], "season int, EventName string")
    df.write.parquet(str(tmp_path / "s"))
    with pytest.raises(MissingColumnsError):
        read_schedule(spark, str(tmp_path / "s"))


def test_nan_becomes_null_and_values_stay(spark, data_dir):
    laps = read_laps(spark, table_path(f"{data_dir}/odd", "lap_timing"))
    assert laps.where(F.isnan("LapNumber") | F.isnan("Stint") | F.isnan("SpeedST")).count() == 0
    raw = spark.read.parquet(table_path(f"{data_dir}/odd", "lap_timing"))
    assert laps.count() == raw.count()
    assert laps.schema["LapTime"].dataType.simpleString() == "bigint"


def test_absent_measures_are_null_columns(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 2024, "A", "R", 0, 100, 20.0)],
        "sample_id long, season int, event_name string, session_type string, wx_seq long, Time long, AirTemp double",
    )
    df.write.parquet(str(tmp_path / "w"))
    wx = read_weather(spark, str(tmp_path / "w"))
    row = wx.collect()[0]
    assert row.AirTemp == 20.0 and row.WindSpeed is None and row.Rainfall is None
    assert wx.schema["Rainfall"].dataType.simpleString() == "boolean"


def test_csv_bad_values_are_marked(spark, tmp_path):
    path = tmp_path / "laps.csv"
    header = "lap_seq,season,event_name,session_type,Driver,LapNumber,Stint,Compound,LapTime,Sector1Time,Sector2Time,Sector3Time,Time"
    # Made-up rows; the second has a lap number that is not a number.
    path.write_text(header + "\n1,2024,A,R,AAA,1.0,1,SOFT,90000000000,,,,100\n2,2024,A,R,AAA,x,1,SOFT,,,,,\n")
    laps = read_laps(spark, str(path), fmt="csv")
    got = sorted((r.lap_seq, r.LapNumber, r[MALFORMED]) for r in laps.collect())
    assert got == [(1, 1.0, False), (2, None, True)]


def test_csv_session_with_bad_value_is_invalid(spark, tmp_path):
    from builders import schedule, weather

    from lapforge.plans.enrich import enrich_laps
    from lapforge.plans.quality import session_status

    header = "lap_seq,season,event_name,session_type,Driver,LapNumber,Stint,Compound,LapTime,Sector1Time,Sector2Time,Sector3Time,Time"
    # Made-up rows: Monaco is clean, Qatar has one lap number that is not a number.
    good = [f"{i},2024,Monaco Grand Prix,R,AAA,{i}.0,1,SOFT,9{i}000000000,,,,{i}00000000000" for i in range(1, 6)]
    bad = [f"{10 + i},2024,Qatar Grand Prix,R,BBB,{i}.0,1,SOFT,9{i}000000000,,,,{i}00000000000" for i in range(1, 5)]
    bad.append("20,2024,Qatar Grand Prix,R,BBB,lap5,1,SOFT,95000000000,,,,500000000000")
    path = tmp_path / "laps.csv"
    path.write_text("\n".join([header, *good, *bad]) + "\n")
    lp = read_laps(spark, str(path), fmt="csv")
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional"), (2024, "Qatar Grand Prix", "conventional")])
    wx = weather(spark, [{"Time": 0}])
    e = enrich_laps(lp, cal, wx)
    assert {r.event_name for r in e.collect()} == {"Monaco Grand Prix"}
    status = {r.event_name: r.status for r in session_status(lp, cal, wx, e).collect()}
    assert status == {"Monaco Grand Prix": "ok", "Qatar Grand Prix": "invalid"}
