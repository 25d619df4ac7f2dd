"""Streaming ingest over a landing folder of made-up lap files, against a batch rebuild."""

from builders import laps, schedule, weather

from lapforge.plans.enrich import enrich_laps
from lapforge.sinks import read_laps_parquet
from lapforge.streaming import read_race_summary, start_lap_ingest
from lapforge.streaming.lap_stream import BATCH, PART, land, read_parts


def test_stream_equals_batch_and_restart_is_harmless(spark, tmp_path):
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional"), (2024, "Qatar Grand Prix", "conventional")])
    rows = [
        {"lap_seq": i, "LapTime": 90.0 + (i % 4) * 5, "Time": 90.0 * i, "event_name": ev, "LapNumber": float(i)}
        for ev in ("Monaco Grand Prix", "Qatar Grand Prix")
        for i in range(1, 13)
    ]
    for r in rows:
        if r["event_name"] == "Qatar Grand Prix":
            r["lap_seq"] += 100
    lp = laps(spark, rows)
    wx = weather(spark, [{"Time": 0, "event_name": ev} for ev in ("Monaco Grand Prix", "Qatar Grand Prix")])
    landing = tmp_path / "landing"
    # Three files; the last holds late laps of the first session.
    lp.where("lap_seq <= 8").coalesce(1).write.parquet(str(landing / "a"))
    lp.where("lap_seq > 100").coalesce(1).write.parquet(str(landing / "b"))
    lp.where("lap_seq > 8 and lap_seq <= 100").coalesce(1).write.parquet(str(landing / "c"))
    kw = dict(
        output_path=str(tmp_path / "laps"),
        state_path=str(tmp_path / "state"),
        summary_path=str(tmp_path / "summary"),
        max_files_per_trigger=1,
    )
    start_lap_ingest(spark, str(landing / "*"), cal, wx, **kw).awaitTermination()
    start_lap_ingest(spark, str(landing / "*"), cal, wx, **kw).awaitTermination()
    cols = ["lap_seq", "stint_lap", "is_safety_car", "is_outlier", "LapTime"]
    got = sorted(tuple(r) for r in read_laps_parquet(spark, kw["output_path"]).select(*cols).collect())
    want = sorted(tuple(r) for r in enrich_laps(lp, cal, wx).select(*cols).collect())
    assert got == want
    summary = {r.event_name: r.total_laps for r in read_race_summary(spark, kw["summary_path"]).collect()}
    assert summary == {"Monaco Grand Prix": 12, "Qatar Grand Prix": 12}


def test_only_touched_parts_are_read(spark, tmp_path):
    raw = str(tmp_path / "raw")
    landed = spark.createDataFrame([(1, 7, 0), (2, 7, 1), (3, 9, 1)], f"lap_seq long, {PART} int, {BATCH} int")
    landed.write.partitionBy(PART, BATCH).parquet(raw)
    found = read_parts(spark, raw, [7])
    assert sorted(r.lap_seq for r in found.collect()) == [1, 2]
    assert all(f"{PART}=7" in name for name in found.inputFiles())


def test_landing_writes_one_file_a_part_however_many_tasks_read_the_batch(spark, tmp_path):
    raw = str(tmp_path / "raw")
    batch = spark.range(0, 400, 1, 16).selectExpr("id AS lap_seq", f"CAST(id % 5 AS INT) AS {PART}")
    land(batch, {p: 80 for p in range(5)}, 0, raw)
    found = spark.read.parquet(raw)
    assert found.count() == 400
    assert len(found.inputFiles()) == 5


def test_landing_spreads_a_large_part_over_files(spark, tmp_path):
    raw = str(tmp_path / "raw")
    batch = spark.range(0, 400, 1, 16).selectExpr("id AS lap_seq", f"IF(id < 390, 1, 2) AS {PART}")
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge_small)
    spark.conf.set(merge_small, "false")
    try:
        land(batch, {1: 390, 2: 10}, 0, raw, file_rows=100)
    finally:
        spark.conf.set(merge_small, before)
    found = spark.read.parquet(raw)
    assert sorted(r.lap_seq for r in found.collect()) == list(range(400))
    assert 1 < len([f for f in found.inputFiles() if f"{PART}=1/" in f]) <= 4


def test_only_race_records_are_landed_again(spark, tmp_path):
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional")])
    rows = [
        {"lap_seq": i, "LapTime": 90.0, "Time": 90.0 * i, "event_name": "Monaco Grand Prix", "LapNumber": float(i), "session_type": kind}
        for i, kind in enumerate(["R", "FP1", "R", "Q", "R"], 1)
    ]
    laps(spark, rows).write.parquet(str(tmp_path / "landing"))
    wx = weather(spark, [{"Time": 0, "event_name": "Monaco Grand Prix"}])
    out, state = str(tmp_path / "laps"), str(tmp_path / "state")
    start_lap_ingest(spark, str(tmp_path / "landing"), cal, wx, output_path=out, state_path=state).awaitTermination()
    assert sorted(r.lap_seq for r in spark.read.parquet(f"{state}/landed").collect()) == [1, 3, 5]
    assert sorted(r.lap_seq for r in read_laps_parquet(spark, out).collect()) == [1, 3, 5]
