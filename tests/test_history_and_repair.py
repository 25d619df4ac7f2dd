"""Lost values, late records, passes and stops on small sessions made up for the tests."""

import datetime as dt
import random

from builders import BASE, NS, laps, schedule

from lapforge.plans import history, races, repair

CAL = [(2024, "Monaco Grand Prix", "conventional")]


def test_only_settled_values_are_restored(spark):
    car = {"DriverNumber": "1", "Team": "Team A"}
    rows = [
        {**car, "LapNumber": 1.0, "LapTime": 90},
        {**car, "LapNumber": None, "Stint": None, "LapTime": 90},
        {**car, "LapNumber": None, "Driver": None, "LapTime": None, "Time": 360, "LapStartTime": 270 * NS},
        {**car, "LapNumber": 4.0, "LapTime": 90},
        # One number is missing for two records, and the stint may be either of two.
        {**car, "LapNumber": None, "Stint": None, "LapTime": 90},
        {**car, "LapNumber": None, "Stint": 2.0, "LapTime": 90},
        {**car, "LapNumber": 6.0, "Stint": 2.0, "LapTime": 90},
        # Two drivers share a car, so its third record could be either's.
        {"DriverNumber": "2", "Team": "Team B", "Driver": "BBB", "LapTime": 90},
        {"DriverNumber": "2", "Team": "Team B", "Driver": "CCC", "LapTime": 90},
        {"DriverNumber": "2", "Team": "Team B", "Driver": None, "LapTime": None, "Time": 80, "LapStartTime": 90 * NS},
    ]
    given = laps(spark, rows)
    found = {r.lap_seq: r for r in repair.repair_laps(given.unionByName(given)).collect()}
    assert {k: r.restored for k, r in found.items()} == {2: ["LapNumber", "Stint"], 3: ["Driver", "LapNumber", "LapTime"]}
    assert (found[2].LapNumber, found[2].Stint) == (2.0, 1.0)
    assert (found[3].Driver, found[3].LapNumber, found[3].LapTime) == ("AAA", 3.0, 90 * NS)
    assert repair.repair_laps(given.limit(0)).count() == 0


def test_repaired_records_need_no_repair(spark, data_dir):
    from lapforge.sources import read_laps, table_path

    given = read_laps(spark, table_path(f"{data_dir}/odd", "lap_timing"))
    fixed = repair.repair_laps(given)
    values = ["Driver", "LapNumber", "Stint", "LapTime"]
    kept = given.join(fixed, "lap_seq", "left_anti").select(given.columns)
    mended = given.drop(*values).join(fixed.select("lap_seq", *values), "lap_seq").select(given.columns)
    assert fixed.count() > 0 and repair.repair_laps(kept.unionByName(mended)).count() == 0


def test_a_late_record_changes_the_flags_around_it(spark):
    late = BASE + dt.timedelta(days=3)
    times = [90, 90, 120, 90, 90]
    rows = [{"LapTime": t, "ingested_at": late if i == 4 else BASE} for i, t in enumerate(times)]
    rows.append({"LapTime": 80, "Driver": None, "ingested_at": BASE + dt.timedelta(days=1)})
    found = history.race_summary_history(laps(spark, rows), schedule(spark, CAL)).orderBy("from_date").collect()
    day = BASE.date()
    assert [(r.from_date, r.to_date, r.total_laps, r.fastest_lap, r.sc_laps) for r in found] == [
        (day, day, 4, 90.0, 0),
        (day + dt.timedelta(days=1), day + dt.timedelta(days=2), 5, 80.0, 0),
        (day + dt.timedelta(days=3), None, 6, 80.0, 1),
    ]


def test_a_malformed_late_record_ends_the_history(spark):
    rows = [{"LapTime": 90}, {"LapTime": 91, "LapNumber": 2.5, "ingested_at": BASE + dt.timedelta(days=2)}]
    found = history.race_summary_history(laps(spark, rows), schedule(spark, CAL)).collect()
    assert [(r.from_date, r.to_date, r.total_laps) for r in found] == [
        (BASE.date(), BASE.date() + dt.timedelta(days=1), 1)
    ]


def test_passes_match_a_count_of_all_pairs(spark):
    rnd = random.Random(5)
    clocks = {f"D{i:02}": [rnd.randint(1, 12) for _ in range(4)] for i in range(19)}
    pits = {(d, n) for d in clocks for n in range(4) if rnd.random() < 0.1}
    rows = [
        {"Driver": d, "LapNumber": float(n + 1), "Time": 100 * n + t, "PitInTime": 1 if (d, n) in pits else None}
        for d, ts in clocks.items()
        for n, t in enumerate(ts)
    ]
    expected = {d: [0, 0, 0] for d in clocks}
    for n in range(1, 4):
        running = [d for d in clocks if (d, n) not in pits]
        for a in running:
            expected[a][0] += 1
            for b in running:
                if clocks[a][n - 1] > clocks[b][n - 1] and clocks[a][n] < clocks[b][n]:
                    expected[a][1] += 1
                    expected[b][2] += 1
    found = races.on_track_passes(laps(spark, rows)).collect()
    assert {r.Driver: [r.laps, r.made, r.lost] for r in found} == expected
    assert sum(r.made for r in found) > 50
