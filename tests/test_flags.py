"""Lap flags and stint numbering, by hand-derived cases and against a brute-force
row-by-row implementation (which also covers re-sent copies)."""

import random
import statistics

import pytest
from builders import laps, schedule

from lapforge.plans.enrich import scheduled_records

CASES = [
    ("one slow lap", [90, 90, 120, 90, 90], [3], []),
    ("slow laps at the edges", [90, 120, 90, 90, 90, 120, 90], [], []),
    ("exactly 1.2 times", [90, 90, 108, 90, 90], [], []),
    ("82 x 1.2 below 98.4 in DOUBLE", [82, 82, 98.4, 82, 82], [3], []),
    ("exactly 2 times", [90, 90, 180, 90, 90], [3], []),
    ("both flags", [90, 90, 200, 90, 90], [3], [3]),
    ("outlier at the edge", [200, 90, 90, 90, 90], [], [1]),
    ("fewer than five rows", [90, 90, 250, 90], [], []),
    ("NULL voids the frame but counts as a row", [90, None, 200, 90, 90], [], [3]),
    ("two slow laps in a row", [90, 90, 130, 130, 90, 90], [3, 4], []),
    ("three slow laps in a row", [90, 90, 130, 130, 130, 90, 90], [], []),
    ("median interpolates to 95", [80, 80, 90, 100, 185, 195], [], [6]),
    ("laps that the filter drops still count", [20, 20, 90, 20, 90], [3], [3, 5]),
    ("all NULL", [None] * 5, [], []),
]


def _run(spark, rows, cal=None):
    cal = cal or [(2024, "Monaco Grand Prix", "conventional")]
    return scheduled_records(laps(spark, rows), schedule(spark, cal))


@pytest.mark.parametrize("name,times,sc,out", CASES, ids=[c[0] for c in CASES])
def test_flag_cases(spark, name, times, sc, out):
    df = _run(spark, [{"LapTime": t} for t in times])
    got = df.select("LapNumber", "is_safety_car", "is_outlier").collect()
    assert sorted(int(r.LapNumber) for r in got if r.is_safety_car) == sc
    assert sorted(int(r.LapNumber) for r in got if r.is_outlier) == out


def test_null_driver_gets_no_flags(spark):
    df = _run(spark, [{"LapTime": t, "Driver": None} for t in [90, 90, 200, 90, 90]])
    assert df.where("is_safety_car or is_outlier").count() == 0
    assert df.where("stint_lap is not null").count() == 0


def test_stint_change_and_other_session_change_nothing(spark):
    rows = [{"LapTime": t, "Stint": 1.0 if i < 2 else 2.0} for i, t in enumerate([90, 90, 200, 90, 90])]
    rows += [{"LapTime": 95, "session_type": "R", "event_name": "Monaco Grand Prix", "season": 2023} for _ in range(5)]
    cal = [(2024, "Monaco Grand Prix", "conventional"), (2023, "Monaco Grand Prix", "conventional")]
    df = _run(spark, rows, cal).where("season = 2024")
    got = {int(r.LapNumber): (r.is_safety_car, r.is_outlier) for r in df.collect()}
    assert got[3] == (True, True)


def test_stint_lap_example(spark):
    rows = [
        {"LapNumber": 1.0, "Stint": 1.0},
        {"LapNumber": 2.0, "Stint": 1.0},
        {"LapNumber": 5.0, "Stint": 1.0},
        {"LapNumber": 6.0, "Stint": 2.0},
        {"LapNumber": 7.0, "Stint": None},
        {"LapNumber": 8.0, "Stint": 1.0},
    ]
    df = _run(spark, [dict(r, LapTime=90.0) for r in rows])
    got = [r.stint_lap for r in df.orderBy("LapNumber").collect()]
    assert got == [1, 2, 3, 1, None, 4]


def brute_force(records):
    """Row-by-row rules over expanded rows of one driver's session.

    records: list of (lap_number, lap_seq, stint, time, copies)."""
    rows = []
    for ln, seq, st, t, w in records:
        rows.extend([(ln, seq, st, t)] * w)
    rows.sort(key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    n = len(rows)
    times = [r[3] for r in rows]
    vals = [t for t in times if t is not None]
    med = statistics.median(vals) if vals else None
    out = []
    stint_count = {}
    for i, (ln, seq, st, t) in enumerate(rows):
        frame = times[i - 2 : i + 3] if i >= 2 and i + 2 < n else None
        sc = bool(frame and all(x is not None for x in frame) and t > sorted(frame)[2] * 1.2)
        outl = bool(n >= 5 and t is not None and med is not None and t > med * 2.0)
        if st is None:
            sl = None
        else:
            stint_count[st] = stint_count.get(st, 0) + 1
            sl = stint_count[st]
        out.append((seq, sl, sc, outl))
    return sorted(out, key=lambda r: (r[0], r[1] if r[1] is not None else -1, r[2], r[3]))


@pytest.mark.parametrize("seed", range(6))
def test_weighted_windows_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    records = []
    n = rnd.randint(1, 14)
    for i in range(n):
        t = rnd.choice([None, 90.0, 91.0, 110.0, 130.0, 200.0, 250.0, 20.0])
        ln = rnd.choice([float(i + 1)] * 6 + [None])
        st = rnd.choice([1.0, 1.0, 2.0, None])
        w = rnd.choice([1, 1, 1, 2, 3, 7])
        records.append((ln, i + 1, st, t, w))
    rows = []
    for ln, seq, st, t, w in records:
        rows.extend([{"lap_seq": seq, "LapNumber": ln, "Stint": st, "LapTime": t}] * w)
    df = _run(spark, rows)
    got = sorted(
        ((r.lap_seq, r.stint_lap, r.is_safety_car, r.is_outlier) for r in df.collect()),
        key=lambda r: (r[0], r[1] if r[1] is not None else -1, r[2], r[3]),
    )
    expected = brute_force([(ln, seq, None if st is None else int(st), t, w) for ln, seq, st, t, w in records])
    assert got == expected


def test_order_and_partitioning_do_not_matter(spark):
    rows = [{"LapTime": t} for t in [90, 90, 120, 90, 90, 130, 91, 92, 93]]
    base = _run(spark, rows).select("lap_seq", "stint_lap", "is_safety_car", "is_outlier")
    shuffled_laps = laps(spark, rows).repartition(5).orderBy("LapTime")
    from builders import schedule as cal

    again = scheduled_records(shuffled_laps, cal(spark, [(2024, "Monaco Grand Prix", "conventional")]))
    assert sorted(base.collect()) == sorted(
        again.select("lap_seq", "stint_lap", "is_safety_car", "is_outlier").collect()
    )


@pytest.mark.parametrize("span", [1, 2, 3, 1000])
def test_chunked_sequences_match_whole_sequences(spark, data_dir, span):
    from lapforge.sources import read_inputs

    cal, lp, _ = read_inputs(spark, f"{data_dir}/odd")
    cols = ["lap_seq", "stint_lap", "is_safety_car", "is_outlier"]
    whole = scheduled_records(lp, cal, hot_rows=None).select(*cols).collect()
    chunked = scheduled_records(lp, cal, hot_rows=0, chunk_span=span).select(*cols).collect()
    def key(r):
        return (r[0], -1 if r[1] is None else r[1], r[2], r[3])

    assert sorted(map(tuple, whole), key=key) == sorted(map(tuple, chunked), key=key)


@pytest.mark.parametrize("seed", range(4))
def test_chunked_windows_match_brute_force(spark, seed):
    rnd = random.Random(100 + seed)
    records = []
    for i in range(rnd.randint(1, 16)):
        t = rnd.choice([None, 90.0, 91.0, 110.0, 130.0, 200.0])
        ln = rnd.choice([float(rnd.randint(1, 4))] * 5 + [None])
        st = rnd.choice([1.0, 2.0, None])
        records.append((ln, i + 1, st, t, rnd.choice([1, 1, 2, 3])))
    rows = []
    for ln, seq, st, t, w in records:
        rows.extend([{"lap_seq": seq, "LapNumber": ln, "Stint": st, "LapTime": t}] * w)
    df = scheduled_records(laps(spark, rows), schedule(spark, [(2024, "Monaco Grand Prix", "conventional")]), hot_rows=0, chunk_span=2)
    got = sorted(
        ((r.lap_seq, r.stint_lap, r.is_safety_car, r.is_outlier) for r in df.collect()),
        key=lambda r: (r[0], r[1] if r[1] is not None else -1, r[2], r[3]),
    )
    expected = brute_force([(ln, seq, None if st is None else int(st), t, w) for ln, seq, st, t, w in records])
    assert got == expected


@pytest.mark.parametrize("span", [1, 2, 1000])
def test_chunked_pit_stops_match_whole(spark, data_dir, span):
    from lapforge.operators.filters import scheduled_laps as select
    from lapforge.plans.analytics import pit_stops
    from lapforge.sources import read_inputs

    cal, lp, _ = read_inputs(spark, f"{data_dir}/odd")
    sel = select(lp, cal)
    whole = sorted(map(tuple, pit_stops(sel, hot_rows=None).collect()), key=str)
    chunked = sorted(map(tuple, pit_stops(sel, hot_rows=0, chunk_span=span).collect()), key=str)
    assert whole == chunked and len(whole) > 10


def assert_places(rows, group, value):
    """Each row's place is one plus the rows of its group with a smaller value."""
    values = {}
    for r in rows:
        values.setdefault(tuple(r[k] for k in group), []).append(r[value])
    for r in rows:
        own = values[tuple(r[k] for k in group)]
        assert r.place == 1 + sum(v < r[value] for v in own)
        assert r.gap == pytest.approx(r[value] - min(own), abs=1e-6)


@pytest.mark.parametrize("bucket_ns", [1, 1_000_000, 10**12])
def test_places_on_each_lap(spark, data_dir, bucket_ns):
    from lapforge.operators.filters import scheduled_laps as select
    from lapforge.plans.analytics import gap_to_leader
    from lapforge.sources import read_inputs

    cal, lp, _ = read_inputs(spark, f"{data_dir}/odd")
    rows = gap_to_leader(select(lp, cal), bucket_ns=bucket_ns).collect()
    assert len(rows) > 100
    assert_places(rows, ["season", "event_name", "session_type", "LapNumber"], "Time")


@pytest.mark.parametrize("bucket_s", [0.001, 1.0, 1000.0])
def test_places_in_qualifying(spark, data_dir, bucket_s):
    from lapforge.plans.analytics import qualifying_order
    from lapforge.sources import read_laps, table_path

    lp = read_laps(spark, table_path(f"{data_dir}/odd", "lap_timing"))
    rows = qualifying_order(lp, bucket_s=bucket_s).collect()
    assert len(rows) > 20
    assert_places(rows, ["season", "event_name"], "best_lap")
