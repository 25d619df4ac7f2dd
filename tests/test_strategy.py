"""Pit plans, against a dense least-squares fit and a search of every plan. The races are made up for the tests."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest

from lapforge.plans.strategy import TYRES, cheapest_plan, tyre_model


def every_plan(laps, stops, offsets, wears):
    """Costs of all plans by text, lap by lap."""
    def splits(n, parts):
        if parts == 1:
            yield (n,)
            return
        for first in range(1, n - parts + 2):
            yield from ((first, *rest) for rest in splits(n - first, parts - 1))

    costs = {}
    for tyres in combinations_with_replacement([i for i in range(3) if offsets[i] is not None], stops + 1):
        if len(set(tyres)) > 1:
            for split in splits(laps, stops + 1):
                plan = sorted(zip(tyres, split))
                cost = sum(offsets[t] + wears[t] * age for t, n in plan for age in range(1, n + 1))
                costs["-".join(f"{TYRES[t]}:{n}" for t, n in plan)] = cost
    return costs


@pytest.mark.parametrize("seed", range(12))
def test_plan_is_the_cheapest_of_all(seed):
    rnd = random.Random(seed)
    offsets = [rnd.uniform(-1, 1) for _ in TYRES]
    wears = [rnd.choice([0.0, -0.02, 0.03, 0.1]) for _ in TYRES]
    if seed % 3 == 0:
        offsets[1] = wears[1] = None
    if seed % 4 == 1:
        offsets, wears = [0.0] * 3, [0.05] * 3
    for stops in (1, 2, 3):
        costs = every_plan(13, stops, offsets, wears)
        least = min(costs.values())
        cost, text = cheapest_plan(13, stops, offsets, wears)
        assert cost == pytest.approx(least)
        assert text == min(t for t, c in costs.items() if c < least + 1e-9)
    assert cheapest_plan(3, 3, offsets, wears) is None
    assert cheapest_plan(9, 1, [0.0, None, None], [0.1, None, None]) is None


def test_tyre_model_equals_a_dense_fit(spark):
    rnd = random.Random(3)
    rows = []
    for driver in range(6):
        age, tyre = 0, driver % 3
        for lap in range(2, 40):
            age += 1
            if rnd.random() < 0.08:
                age, tyre = 1, rnd.randrange(3)
            time = 90 + driver + (0, -0.4, -0.9)[tyre] + (0.03, 0.06, 0.1)[tyre] * age - 0.05 * lap + rnd.gauss(0, 0.2)
            rows.append(("monza", 2024, "Race", f"D{driver}", TYRES[tyre], age, lap, time))
    # One stint of one driver cannot tell wear from fuel.
    rows += [("spa", 2024, "Other", "D1", "hard", n, n + 1, 100.0 + n) for n in range(1, 20)]
    columns = "track_id string, season int, event_name string, Driver string, compound_normalized string, stint_lap long, LapNumber int, LapTime double"
    found = tyre_model(spark.createDataFrame(rows, columns)).collect()
    rows = [r for r in rows if r[0] == "monza"]
    design = np.array([
        [r[3] == f"D{i}" for i in range(6)] + [r[4] == t for t in TYRES[1:]] + [(r[4] == t) * r[5] for t in TYRES] + [r[6]]
        for r in rows
    ], dtype=float)
    dense = np.linalg.lstsq(design, np.array([r[7] for r in rows]), rcond=None)[0]
    assert [r.track_id for r in found] == ["monza"]
    assert found[0].offsets == pytest.approx([0, *dense[6:8]]) and found[0].wears == pytest.approx(dense[8:11])


def test_plans_of_landed_races(spark, data_dir):
    from lapforge.plans.strategy import run_best_pit_plan

    found = run_best_pit_plan(spark, f"{data_dir}/sf0.01").collect()
    races = {}
    for r in found:
        races.setdefault((r.season, r.event_name), {})[r.stops] = r
        stints = [part.split(":") for part in r.plan.split("-")]
        assert len(stints) == r.stops + 1 and sum(int(n) for _, n in stints) == r.laps and len({t for t, _ in stints}) > 1
    assert races and all(sorted(p) == [1, 2, 3] and min(r.loss for r in p.values()) == 0 for p in races.values())


def test_replay_on_another_plan(spark):
    from builders import laps

    from lapforge.plans.strategy import replay

    def race(driver, stop, total, last=10):
        return [
            {
                "Driver": driver, "LapNumber": float(n), "Time": total * n / 10, "LapTime": total / 10,
                "Stint": 1.0 if n < stop else 2.0, "Compound": "HARD" if n < stop else "SOFT",
            }
            for n in range(1, last + 1)
        ]

    rows = race("A", 6, 900) + race("B", 3, 903) + race("C", 11, 904) + race("D", 6, 950, last=9)
    # E changes tyres on a lap after the last timed one.
    rows += [{**r, "Time": r["Time"] if r["LapNumber"] <= 10 else None} for r in race("E", 12, 990, last=12)]
    key = (2024, "Monaco Grand Prix")
    model = "season int, event_name string, laps int, offsets array<double>, wears array<double>, pit_loss_time long"
    models = spark.createDataFrame([(*key, 10, [0.0, None, -1.0], [0.5, None, 1.0], 20)], model)
    plans = spark.createDataFrame([(*key, "hard:5-soft:5")], "season int, event_name string, plan string")
    found = {r.Driver: tuple(r)[3:] for r in replay(laps(spark, rows), models, plans).collect()}
    # On the plan: 7.5 + 10 + 20 s. B drove 2 laps on hard and 8 on soft: 1.5 + 28 + 20 s. C did not stop: 27.5 s.
    assert found == {
        "A": (1, 900.0, 0.0, 900.0, 1), "B": (2, 903.0, 12.0, 891.0, 1),
        "C": (3, 904.0, -10.0, 914.0, 3), "D": (5, 855.0, None, None, None),
        "E": (4, 990.0, 10.0, 980.0, 4),
    }


def test_replay_of_landed_races(spark, data_dir):
    from lapforge.plans.strategy import run_strategy_what_if

    rows = run_strategy_what_if(spark, f"{data_dir}/sf0.01").collect()
    for r in [r for r in rows if r.time_lost is not None]:
        # A lapped driver may have stopped the clock earlier, but is not ahead.
        others = [o for o in rows if (o.season, o.event_name) == (r.season, r.event_name) and o.Driver != r.Driver]
        assert r.new_place <= 1 + sum(o.finish_time < r.new_time for o in others)
    assert sum(r.time_lost is not None for r in rows) > 20
