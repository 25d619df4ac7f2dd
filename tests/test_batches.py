"""Session tagging, batch union, and an empty input through the whole enrichment."""

from builders import laps, schedule, weather

from lapforge.operators.batches import tag_session, union_sessions
from lapforge.plans.enrich import enrich_laps
from lapforge.schemas import ENRICHED_COLUMNS


def test_tag_and_union(spark):
    a = tag_session(laps(spark, [{"LapTime": 90.0}]).drop("season", "event_name", "session_type"), 2024, "Monaco Grand Prix", "R")
    b = tag_session(laps(spark, [{"LapTime": 91.0}]).drop("season", "event_name", "session_type", "Team"), 2023, "Qatar Grand Prix", "R")
    both = union_sessions([a, b, b])
    rows = sorted((r.season, r.event_name, r.Team) for r in both.collect())
    assert rows == [(2023, "Qatar Grand Prix", None), (2023, "Qatar Grand Prix", None), (2024, "Monaco Grand Prix", "Team A")]


def test_empty_input_gives_empty_table_with_schema(spark):
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional")])
    out = enrich_laps(laps(spark, [{"LapTime": 90.0}]).where("false"), cal, weather(spark, [{"Time": 0}]))
    assert out.count() == 0 and tuple(out.columns) == ENRICHED_COLUMNS


def test_top_laps_two_phase_is_exact(spark):
    import random

    from lapforge.plans.analytics import top_laps_per_track

    rnd = random.Random(3)
    rows = [
        {"lap_seq": i, "LapTime": float(rnd.choice([80, 81, 81, 82, 83, 84, 85, 90])), "Driver": f"D{i % 7}", "LapNumber": float(i)}
        for i in range(1, 200)
    ]
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional")])
    e = enrich_laps(laps(spark, rows), cal, weather(spark, [{"Time": 0}]))
    for k, buckets in ((1, 3), (3, 4), (10, 16)):
        got = sorted((r.lap_seq, r.rank) for r in top_laps_per_track(e, k=k, buckets=buckets).collect())
        times = {r.lap_seq: r.LapTime for r in e.select("lap_seq", "LapTime").distinct().collect()}
        want = sorted(
            (s, 1 + sum(1 for t in times.values() if t < times[s]))
            for s in times
            if 1 + sum(1 for t in times.values() if t < times[s]) <= k
        )
        assert got == want


def test_approx_medians_within_rank_error(spark, data_dir):
    from pyspark.sql import functions as F

    from lapforge.plans.enrich import enriched_from_folder
    from lapforge.plans.models import approx_session_medians

    e = enriched_from_folder(spark, f"{data_dir}/odd")
    got = approx_session_medians(e).collect()
    groups = (
        e.where("Driver is not null")
        .groupBy("season", "event_name", "session_type", "Driver")
        .agg(F.collect_list("LapTime").alias("v"))
        .collect()
    )
    vals = {(g.season, g.event_name, g.session_type, g.Driver): sorted(g.v) for g in groups}
    for r in got:
        v = vals[(r.season, r.event_name, r.session_type, r.Driver)]
        n = len(v)
        assert r.n == n
        ranks = [i + 1 for i, x in enumerate(v) if x == r.approx_median]
        assert any(abs(rk - 0.5 * n) <= 0.01 * n + 1 for rk in ranks)
