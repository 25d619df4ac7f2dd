"""Pace ratings against a dense solver, and forecasts that know only earlier seasons."""

import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from lapforge.operators.filters import unflagged_laps
from lapforge.plans import forecast, ratings
from lapforge.plans.enrich import enriched_from_folder

COLUMNS = (
    "season int, event_name string, track_id string, Driver string, LapTime double, LapNumber int, stint_lap long, "
    "compound_normalized string, pit_loss_time long, is_outlier boolean, is_safety_car boolean"
)


def lap(season, event, driver, time, number=1, stint_lap=1, tyre="soft", outlier=False, safety_car=False):
    return (season, event, event.lower(), driver, time, number, stint_lap, tyre, 20, outlier, safety_car)


def dense(rows):
    """Ratings of one season by least squares over all laps at once."""
    drivers, races = sorted({r[3] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(drivers) + len(races)))
    for i, r in enumerate(rows):
        a[i, drivers.index(r[3])] = a[i, len(drivers) + races.index(r[1])] = 1
    effects = np.linalg.lstsq(a, np.log([r[4] for r in rows]), rcond=None)[0]
    groups = {d: {d} for d in drivers}
    for race in races:
        met = set().union(*[groups[r[3]] for r in rows if r[1] == race])
        for d in met:
            groups[d] = met
    out = {}
    for d in drivers:
        middle = np.mean([effects[drivers.index(x)] for x in groups[d]])
        out[d] = (len(groups[d]), math.exp(effects[drivers.index(d)] - middle))
    return out


def check_ratings(df, rows):
    found = {r["Driver"]: r for r in ratings.driver_pace_rating(df).collect()}
    expected = dense(rows)
    assert set(found) == set(expected)
    for driver, (size, rating) in expected.items():
        assert found[driver]["group_size"] == size
        assert math.isclose(found[driver]["rating"], rating, rel_tol=1e-9)
        mine = [r for r in rows if r[3] == driver]
        assert (found[driver]["laps"], found[driver]["races"]) == (len(mine), len({r[1] for r in mine}))


def test_ratings_equal_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    # Two groups that never meet, one joined only by a chain, and a driver alone.
    fields = {"A": "abc", "B": "cd", "C": "de", "X": "uvw", "Y": "wu", "Z": "q"}
    rows = [
        lap(2024, race, d, float(80 + ord(race) % 7 + ord(d) % 5 + rng.normal()), n)
        for race, ds in fields.items()
        for d in ds
        for n in range(int(rng.integers(1, 9)))
    ]
    rows.append(rows[0])
    noise = [lap(2024, "A", None, 70.0), lap(2024, "A", "a", 200.0, outlier=True), lap(2024, "A", "a", 99.0, safety_car=True)]
    check_ratings(spark.createDataFrame(rows + noise, COLUMNS), rows)
    assert ratings.driver_pace_rating(spark.createDataFrame([], COLUMNS)).count() == 0


def test_ratings_of_landed_laps(spark, data_dir):
    enriched = enriched_from_folder(spark, f"{data_dir}/odd", lap_columns=()).where("season = 2024")
    rows = [
        (2024, r["event_name"], None, r["Driver"], r["LapTime"])
        for r in unflagged_laps(enriched).where("Driver IS NOT NULL").collect()
    ]
    check_ratings(enriched, rows)


def calendar(spark, rows):
    return spark.createDataFrame(rows, "season int, EventName string, EventFormat string")


def test_forecasts_know_only_earlier_seasons(spark):
    laps = [lap(2022, "A", "x", 80.0, n, n) for n in range(1, 11)] + [lap(2023, "A", "x", 90.0, n, n) for n in range(1, 13)]
    # What happens in the forecast season itself must not matter.
    future = [lap(2024, "A", "x", 250.0, n, n, "hard") for n in range(1, 30)]
    weekends = calendar(spark, [(2022, "A", "conventional"), (2024, "A", "conventional"), (2024, "B", "conventional"), (2024, "C", "sprint")])
    found = [forecast.forecast_races(spark.createDataFrame(x, COLUMNS), weekends).collect() for x in (laps, laps + future)]
    assert sorted(map(str, found[0])) == sorted(map(str, found[1])) and len(found[0]) == 90
    for r in found[0]:
        if (r["season"], r["event_name"]) == (2024, "A"):
            assert r["laps"] == 12 and math.isclose(r["pace"], (800 + 1080) / 22)
            plain = 12 * r["pace"] + 20 * r["stops"]
            assert abs(r["race_time"] - plain) < 0.2 * plain and r["place"] >= 1
        else:
            assert r["laps"] is r["pace"] is r["race_time"] is r["place"] is None


def test_forecast_pace_on_past_races(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    enriched = enriched_from_folder(spark, folder, lap_columns=())
    true = {(r["season"], r["event_name"]): r for r in unflagged_laps(enriched).groupBy("season", "event_name", "track_id").agg(F.avg("LapTime").alias("m"), F.count("*").alias("n")).collect()}
    errors, plain = [], []
    for r in forecast.run_race_forecast(spark, folder).where("strategy = 'soft-hard' AND pace IS NOT NULL").collect():
        race = true.get((r["season"], r["event_name"]))
        if race:
            earlier = [t for t in true.values() if t["track_id"] == race["track_id"] and t["season"] < r["season"]]
            errors.append(abs(r["pace"] - race["m"]))
            plain.append(abs(sum(t["m"] * t["n"] for t in earlier) / sum(t["n"] for t in earlier) - race["m"]))
    assert errors and statistics.median(errors) <= 1.05 * statistics.median(plain)
