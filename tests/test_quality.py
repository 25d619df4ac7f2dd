"""Data-quality checks on made-up inputs with known answers."""

from builders import laps, schedule, weather

from lapforge.plans.enrich import enrich_laps
from lapforge.plans.quality import dropped_laps, duplicate_records, event_name_variants, session_status
from lapforge.sources import read_laps, read_schedule, table_path


def test_dropped_reasons_and_count_law(spark, data_dir):
    folder = f"{data_dir}/odd"
    lp = read_laps(spark, table_path(folder, "lap_timing"))
    cal = read_schedule(spark, table_path(folder, "event_schedule"))
    wx = spark.read.parquet(table_path(folder, "session_weather"))
    dropped = dropped_laps(lp, cal)
    assert dropped.count() + enrich_laps(lp, cal, wx).count() == lp.count()


def test_invalid_session_is_reported_and_dropped(spark):
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional"), (2024, "Qatar Grand Prix", "conventional")])
    rows = [{"LapTime": 90.0} for _ in range(5)] + [{"LapTime": 90.0, "LapNumber": 6.5}]
    rows += [{"LapTime": 91.0, "event_name": "Qatar Grand Prix"}]
    lp = laps(spark, rows)
    wx = weather(spark, [{"Time": 0}])
    e = enrich_laps(lp, cal, wx)
    assert [r.event_name for r in e.collect()] == ["Qatar Grand Prix"]
    status = {r.event_name: (r.status, r.raw_laps, r.kept_laps, r.has_weather) for r in session_status(lp, cal, wx, e).collect()}
    assert status == {"Monaco Grand Prix": ("invalid", 6, 0, True), "Qatar Grand Prix": ("ok", 1, 1, False)}
    reasons = {r.reason for r in dropped_laps(lp, cal).collect()}
    assert reasons == {"invalid_session"}


def test_duplicates_identical_and_earliest(spark):
    import datetime as dt

    a = {"lap_seq": 7, "LapTime": 90.0, "ingested_at": dt.datetime(2024, 1, 2)}
    b = {"lap_seq": 7, "LapTime": 90.0, "ingested_at": dt.datetime(2024, 1, 1), "Driver": "BBB"}
    c = {"lap_seq": 8, "LapNumber": 3.0, "LapTime": 91.0, "SpeedST": float("nan")}
    lp = laps(spark, [a, b, c, c])
    got = {r.lap_seq: (r.copies, r.identical, r.Driver) for r in duplicate_records(lp).collect()}
    assert got == {7: (2, False, "BBB"), 8: (2, True, "AAA")}


def test_name_variants(spark):
    cal = schedule(spark, [(2024, "British Grand Prix", "conventional")])
    lp = laps(spark, [{"event_name": "british grand prix"}, {"event_name": "British Grand Prix"}, {"event_name": "Foo Grand Prix"}])
    got = event_name_variants(lp, cal).collect()
    assert [(r.track_id, r.names, r.lap_rows, r.in_schedule) for r in got] == []
    lp2 = laps(spark, [{"event_name": "Monaco Grand Prix"}, {"event_name": "Monaco  Grand Prix"}] * 2)
    got = event_name_variants(lp2, cal).collect()
    assert [(r.track_id, r.names, r.lap_rows, r.in_schedule) for r in got] == [
        ("monaco", ["Monaco  Grand Prix", "Monaco Grand Prix"], 4, 0)
    ]
