"""Weather as-of join: the sample in force at the lap's clock, first sample as fallback."""

import pytest
from builders import laps, schedule, weather

from lapforge.operators.asof import weather_asof

CASES = [
    ("before, equal, between, after", [(100, 20), (200, 21)], [50, 100, 199, 200, 999], [20, 20, 20, 21, 21]),
    ("NULL lap clock", [(100, 20), (200, 21)], [None], [20]),
    ("NULL in the matched sample stays", [(100, 20), (200, None)], [250], [None]),
    ("NULL in the first sample stays", [(100, None), (200, 21)], [50], [None]),
    ("tied sample times", [(100, 25), (100, 20)], [50, 100], [25, 20]),
    ("unsorted samples", [(200, 21), (100, 20)], [50, 150, 250], [21, 20, 20]),
    ("NULL sample clock", [(None, 19), (100, 20), (None, 30)], [50, 150], [19, 20]),
    ("no samples", [], [100], [None]),
]


@pytest.mark.parametrize("name,samples,clocks,expected", CASES, ids=[c[0] for c in CASES])
def test_asof_cases(spark, name, samples, clocks, expected):
    wx_rows = [{"Time": t, "AirTemp": None if a is None else float(a)} for t, a in samples]
    wx = weather(spark, wx_rows) if wx_rows else weather(spark, [{"Time": 1}]).where("false")
    lp = laps(spark, [{"Time": t, "LapTime": 90.0} for t in clocks])
    got = weather_asof(lp, wx).orderBy("lap_seq").select("AirTemp").collect()
    assert [r.AirTemp for r in got] == expected


def test_copies_of_samples_and_laps_do_not_multiply(spark):
    wx = weather(spark, [{"Time": 100, "AirTemp": 20.0}, {"Time": 200, "AirTemp": 21.0}])
    wx = wx.unionByName(wx)
    lp = laps(spark, [{"Time": 150, "LapTime": 90.0}])
    lp = lp.unionByName(lp)
    got = weather_asof(lp, wx).select("AirTemp").collect()
    assert [r.AirTemp for r in got] == [20.0, 20.0]


def test_sessions_do_not_leak(spark):
    wx = weather(spark, [{"Time": 100, "AirTemp": 20.0, "event_name": "Other Grand Prix"}])
    lp = laps(spark, [{"Time": 150, "LapTime": 90.0}])
    got = weather_asof(lp, wx).select("AirTemp").collect()
    assert [r.AirTemp for r in got] == [None]


def test_enrichment_keeps_row_count(spark):
    from lapforge.plans.enrich import enrich_laps

    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional")])
    wx = weather(spark, [{"Time": t, "AirTemp": float(t)} for t in (100, 200, 300)])
    lp = laps(spark, [{"Time": float(90 * i), "LapTime": 90.0} for i in range(1, 8)])
    out = enrich_laps(lp, cal, wx)
    assert out.count() == 7
