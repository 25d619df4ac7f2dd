"""Publishing: Parquet round trip, catalog table, ingest restart, session merge."""

import pytest
from builders import laps, schedule, weather
from pyspark.sql import functions as F

from lapforge.jobs.ingest import season_ingest, upsert_sessions
from lapforge.plans.enrich import enrich_laps
from lapforge.sinks import MissingTableError, read_laps_parquet, read_laps_table, replace_laps_table, write_laps_parquet
from lapforge.schemas import ENRICHED_SCHEMA


def _inputs(spark):
    cal = schedule(
        spark,
        [(2023, "Monaco Grand Prix", "conventional"), (2024, "Monaco Grand Prix", "conventional")],
    )
    rows = [{"LapTime": 90.0 + i % 3, "season": s, "lap_seq": s * 100 + i, "Time": 90.0 * i} for s in (2023, 2024) for i in range(1, 9)]
    wx = weather(spark, [{"Time": 0, "season": s} for s in (2023, 2024)])
    return cal, laps(spark, rows), wx


def _sorted(df):
    return sorted(tuple(r) for r in df.select("lap_seq", "season", "stint_lap", "LapTime").collect())


def test_overwrite_removes_old_seasons(spark, tmp_path):
    cal, lp, wx = _inputs(spark)
    e = enrich_laps(lp, cal, wx)
    out = str(tmp_path / "laps")
    write_laps_parquet(e, out)
    write_laps_parquet(e.where("season = 2024"), out)
    assert {r.season for r in read_laps_parquet(spark, out).collect()} == {2024}


def test_empty_write_reads_back_empty(spark, tmp_path):
    out = str(tmp_path / "empty")
    write_laps_parquet(spark.createDataFrame([], ENRICHED_SCHEMA), out)
    back = read_laps_parquet(spark, out)
    assert back.count() == 0 and back.columns == [f.name for f in ENRICHED_SCHEMA.fields]


def test_missing_table_is_an_error(spark):
    with pytest.raises(MissingTableError):
        read_laps_table(spark, "laps", "no_such_database_here")


def test_ingest_restart_matches_clean_run(spark, tmp_path):
    cal, lp, wx = _inputs(spark)
    expected = _sorted(enrich_laps(lp, cal, wx))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS restart_test LOCATION '{tmp_path}/db'")

    class Stop(Exception):
        pass

    def stop(step):
        if step.startswith("laps"):
            raise Stop

    kw = dict(
        output_path=str(tmp_path / "laps"), database="restart_test", work_dir=str(tmp_path / "work"), seasons_at_once=1
    )
    with pytest.raises(Stop):
        season_ingest(spark, cal, lp, wx, on_step=stop, **kw)
    assert season_ingest(spark, cal, lp, wx, **kw).published
    season_ingest(spark, cal, lp, wx, **kw)
    assert _sorted(read_laps_table(spark, "laps", "restart_test")) == expected
    summary = spark.table("restart_test.race_summary").collect()
    assert sum(r.total_laps for r in summary) == len(expected)
    assert spark.table("restart_test.circuits").count() == 22


def test_readers_see_one_whole_run(spark, tmp_path):
    cal, lp, wx = _inputs(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cutover_test LOCATION '{tmp_path}/db'")
    # A table left by another job stands where the view goes.
    write_laps_parquet(enrich_laps(lp.limit(0), cal, wx), str(tmp_path / "plain"))
    replace_laps_table(spark, str(tmp_path / "plain"), "laps", "cutover_test")

    class Stop(Exception):
        pass

    def seen():
        laps_seen = spark.table("cutover_test.laps").groupBy("season").count().collect()
        summary = spark.table("cutover_test.race_summary").collect()
        assert {r["season"]: r["count"] for r in laps_seen} == {r.season: r.total_laps for r in summary}
        assert spark.table("cutover_test.circuits").count() == 22
        return sum(r["count"] for r in laps_seen)

    kw = dict(output_path=str(tmp_path / "laps"), database="cutover_test", seasons_at_once=1)
    season_ingest(spark, cal, lp.where("lap_seq % 2 = 0"), wx, work_dir=str(tmp_path / "a"), **kw)
    before = spark.table("cutover_test.laps")
    assert seen() == 8
    stops = []
    while True:
        # Stops after every step in turn, between seasons too.
        def stop(step):
            if step not in stops:
                stops.append(step)
                raise Stop

        try:
            season_ingest(spark, cal, lp, wx, work_dir=str(tmp_path / "b"), on_step=stop, **kw)
            break
        except Stop:
            assert seen() == 8
    assert len(stops) == 3 and seen() == 16
    assert before.count() == 8


def test_empty_ingest_writes_nothing(spark, tmp_path):
    cal, lp, wx = _inputs(spark)
    out = str(tmp_path / "laps")
    write_laps_parquet(enrich_laps(lp, cal, wx), out)
    before = _sorted(read_laps_parquet(spark, out))
    result = season_ingest(
        spark, cal, lp.where("false"), wx, output_path=out, work_dir=str(tmp_path / "w")
    )
    assert not result.published
    assert _sorted(read_laps_parquet(spark, out)) == before


def test_work_folder_is_all_the_scratch_space_needed(spark, tmp_path, monkeypatch):
    from lapforge import session

    def none_set(spark):
        raise RuntimeError("spark.checkpoint.dir is not set")

    monkeypatch.setattr(session, "checkpoint_root", none_set)
    cal, lp, wx = _inputs(spark)
    assert season_ingest(spark, cal, lp, wx, output_path=str(tmp_path / "laps"), work_dir=str(tmp_path / "w")).published
    assert upsert_sessions(spark, lp, lp, cal, wx, str(tmp_path / "merged"), work_dir=str(tmp_path / "m")) == (2023, 2024)


def test_merge_looks_through_the_batch_once(spark, tmp_path, monkeypatch):
    from lapforge.jobs import ingest

    cal, lp, wx = _inputs(spark)
    # A lap landed twice, one without a driver, and one of an event without a name.
    odd = lp.where("lap_seq = 202401").withColumn("Driver", F.lit(None).cast("string"))
    nameless = lp.where("lap_seq = 202402").withColumn("event_name", F.lit(None).cast("string"))
    new = lp.where("season = 2024").unionByName(lp.where("lap_seq = 202403")).unionByName(odd).unionByName(nameless)
    new.write.parquet(str(tmp_path / "batch"))
    plans = []

    def write(merged, *args, **kwargs):
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return write_laps_parquet(merged, *args, **kwargs)

    monkeypatch.setattr(ingest, "write_laps_parquet", write)
    out = str(tmp_path / "laps")
    batch = spark.read.parquet(str(tmp_path / "batch"))
    assert upsert_sessions(spark, new, batch, cal, wx, out) == (2024,)
    merged, rebuilt = read_laps_parquet(spark, out), enrich_laps(new, cal, wx)
    assert merged.count() == 10 and merged.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(merged).isEmpty()
    # The batch only names the sessions to merge; the merge itself doesn't read it again.
    assert "FileScan parquet" not in plans[0]


def test_session_merge_equals_full_rebuild(spark, tmp_path):
    cal, lp, wx = _inputs(spark)
    old, new = lp.where("lap_seq % 3 <> 0"), lp.where("lap_seq % 3 = 0 and season = 2024")
    landed = old.unionByName(new)
    out = str(tmp_path / "laps")
    write_laps_parquet(enrich_laps(old, cal, wx), out)
    untouched = _sorted(read_laps_parquet(spark, out).where("season = 2023"))
    upsert_sessions(spark, landed, new, cal, wx, out, work_dir=str(tmp_path / "m1"))
    upsert_sessions(spark, landed, new, cal, wx, out, work_dir=str(tmp_path / "m2"))
    assert _sorted(read_laps_parquet(spark, out)) == _sorted(enrich_laps(landed, cal, wx))
    assert _sorted(read_laps_parquet(spark, out).where(F.col("season") == 2023)) == untouched


def test_merge_of_other_sessions_rewrites_nothing(spark, tmp_path):
    cal, lp, wx = _inputs(spark)
    out = str(tmp_path / "laps")
    write_laps_parquet(enrich_laps(lp, cal, wx), out)
    files = sorted(read_laps_parquet(spark, out).inputFiles())
    practice = lp.withColumn("session_type", F.lit("FP1"))
    assert upsert_sessions(spark, lp.unionByName(practice), practice, cal, wx, out) == ()
    assert sorted(read_laps_parquet(spark, out).inputFiles()) == files


def test_circuit_list_comes_with_the_ingest(spark, data_dir):
    from lapforge.jobs.ingest import run_circuits
    from lapforge.operators.circuits import circuits_frame

    assert sorted(run_circuits(spark, f"{data_dir}/sf0.001").collect()) == sorted(circuits_frame(spark).collect())
