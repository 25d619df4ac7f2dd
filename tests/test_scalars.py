"""Column functions and simple selections, from hand-derived examples."""

from builders import laps, schedule
from pyspark.sql import functions as F

from lapforge.functions import compound_normalized, fuel_estimate, ns_to_seconds, track_id
from lapforge.operators.circuits import attach_circuits
from lapforge.operators.filters import conventional_events, scheduled_laps, valid_laps


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_seconds(spark):
    assert _one(spark, [91_234_000_000, None], ns_to_seconds, "bigint") == [91.234, None]


def test_track_id(spark):
    names = [
        "British Grand Prix",
        "british grand prix",
        "Mexico City Grand Prix",
        "São Paulo Grand Prix",
        "Grand Prix",
        "Monaco  Grand Prix",
        "Grand Prix de Velo",
    ]
    assert _one(spark, names, track_id) == [
        "great_britain",
        "british",
        "mexico_city",
        "são_paulo",
        "grand_prix",
        "monaco",
        "grand_prix_de_velo",
    ]


def test_compound(spark):
    vals = ["SOFT", "soft", "HYPERSOFT", "", None, "TEST_UNKNOWN", "UNKNOWN", "WET", " SOFT"]
    assert _one(spark, vals, compound_normalized) == [
        "soft",
        "unknown",
        "unknown",
        "unknown",
        "unknown",
        "unknown",
        "unknown",
        "wet",
        "unknown",
    ]


def test_fuel(spark):
    assert _one(spark, [1, 44, 45, 60, None], fuel_estimate, "bigint") == [98.0, 12.0, 10.0, 10.0, 10.0]


def test_circuits(spark):
    df = spark.createDataFrame([("monaco",), ("mexico_city",), ("são_paulo",)], "track_id string")
    got = [(r.pit_loss_time, r.track_length_km) for r in attach_circuits(df).collect()]
    assert got == [(16, 3.337), (20, 5.0), (20, 5.0)]


def test_custom_circuit_table(spark):
    df = spark.createDataFrame([("monaco",), ("nowhere",)], "track_id string")
    custom = spark.createDataFrame([("monaco", 30, 3.0)], "track_id string, pit_loss_time int, track_length_km double")
    got = sorted((r.track_id, r.pit_loss_time, r.track_length_km) for r in attach_circuits(df, custom).collect())
    assert got == [("monaco", 30, 3.0), ("nowhere", 20, 5.0)]


def test_conventional_only(spark):
    cal = schedule(
        spark,
        [
            (2024, "A", "conventional"),
            (2024, "B", "Conventional"),
            (2024, "C", "conventional "),
            (2024, "D", "sprint"),
            (2024, "E", None),
            (2024, "A", "conventional"),
        ],
    )
    assert sorted(r.EventName for r in conventional_events(cal).collect()) == ["A", "A"]


def test_repeated_weekend_keeps_laps_once(spark):
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional")] * 3)
    lp = laps(spark, [{"LapTime": 90.0}, {"LapTime": 91.0, "session_type": "Q"}])
    assert scheduled_laps(lp, cal).count() == 1


def test_lap_time_window(spark):
    lp = laps(spark, [{"LapTime": t} for t in (30.001, 299.999, 30.0, 300.0, None)])
    kept = sorted(round(r.LapTime / 1e9, 3) for r in valid_laps(lp).collect())
    assert kept == [30.001, 299.999]
