"""When to stop and on which tyres, for the shortest race.

Lap times of undisturbed laps are told apart into the pace of each driver in each race,
what a tyre costs from new, what it loses per lap, and what burning fuel gains. Drivers
are fitted by sums over their own laps, so a track comes down to one small system of
equations however many laps it has; the plans are then searched per race.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.operators.circuits import attach_circuits
from lapforge.operators.filters import unflagged_laps
from lapforge.plans.analytics import pit_stops
from lapforge.plans.enrich import enriched_from_folder
from lapforge.plans.races import RACE, race_classification, race_laps
from lapforge.session import materialize

# In the order in which plans name them.
TYRES = ("hard", "medium", "soft")
MOST_STOPS = 3
# A direction in which the laps vary by less than this share does not settle a coefficient.
SETTLED = 1e-9
SAME_COST = 1e-9


def undisturbed_laps(enriched: DataFrame) -> DataFrame:
    """Laps on dry tyres that show a driver's pace: no flag, pit visit, safety car or standing start."""
    return unflagged_laps(enriched).where(
        F.col("Driver").isNotNull()
        & F.col("stint_lap").isNotNull()
        & (F.col("LapNumber") > 1)
        & F.col("PitInTime").isNull()
        & F.col("PitOutTime").isNull()
        & ~F.coalesce(F.col("TrackStatus").rlike("[456]"), F.lit(False))
        & F.col("compound_normalized").isin(*TYRES)
    )


def solve_tyres(within: np.ndarray) -> tuple[list[float | None], list[float | None]] | None:
    """Offset and wear of each tyre, or None where a track's laps do not settle them.

    ``within`` holds the sums of products of the terms (the tyres, their ages, the lap
    number and the lap time) within drivers' races, and in its last row their plain sums.
    Offsets count from the first tyre that the track has; a tyre without laps has no values.
    """
    n = len(TYRES)
    present = [i for i in range(n) if within[-1, i] > 0]
    terms = [*present[1:], *[n + i for i in present], 2 * n]
    matrix, right = within[np.ix_(terms, terms)], within[terms, 2 * n + 1]
    scale = np.sqrt(np.diag(matrix).clip(min=0))
    if not present or (scale == 0).any():
        return None
    scaled = matrix / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < SETTLED:
        return None
    found = dict(zip(terms, (np.linalg.solve(scaled, right / scale) / scale).tolist(), strict=True))
    found[present[0]] = 0.0
    return [found.get(i) for i in range(n)], [found.get(n + i) for i in range(n)]


def tyre_model(laps: DataFrame) -> DataFrame:
    """Per track that settles them: ``offsets`` and ``wears`` of the tyres, in seconds and seconds a lap."""
    on = [(F.col("compound_normalized") == t).cast("double") for t in TYRES]
    terms = [*on, *[o * F.col("stint_lap") for o in on], F.col("LapNumber").cast("double"), F.col("LapTime")]
    size = len(terms)
    pairs = list(combinations_with_replacement(range(size), 2))
    named = laps.select("track_id", *RACE, "Driver", *[t.alias(f"t{i}") for i, t in enumerate(terms)])
    sums = named.groupBy("track_id", *RACE, "Driver").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"t{i}").alias(f"s{i}") for i in range(size)],
        *[F.sum(F.col(f"t{i}") * F.col(f"t{j}")).alias(f"p{i}_{j}") for i, j in pairs],
    )
    # Less the products of a driver's means, only differences within the driver's race are left.
    tracks = sums.groupBy("track_id").agg(
        *[F.sum(F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n")).alias(f"p{i}_{j}") for i, j in pairs],
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(size)],
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                within = np.zeros((size + 1, size))
                for i, j in pairs:
                    within[i, j] = within[j, i] = row[f"p{i}_{j}"]
                within[size] = [row[f"s{i}"] for i in range(size)]
                solved = solve_tyres(within)
                if solved:
                    rows.append((row["track_id"], *solved))
            yield pd.DataFrame(rows, columns=["track_id", "offsets", "wears"])

    return tracks.mapInPandas(solve, "track_id string, offsets array<double>, wears array<double>")


def _stints(laps: int, stints: int, wear: float) -> list[int]:
    """Cheapest lengths of ``stints`` on one tyre: alike if it wears, else all but one as short as can be."""
    if wear > 0:
        return [(laps + i) // stints for i in range(stints)]
    return [1] * (stints - 1) + [laps - stints + 1]


def cheapest_plan(laps: int, stops: int, offsets: list, wears: list) -> tuple[float, str] | None:
    """Cost on the tyres and text of the cheapest plan with ``stops`` stops on two tyres or more;
    the first text of equal ones, None if the race is too short or the track has one tyre."""
    best, texts = np.inf, []
    ages = np.arange(laps + 1, dtype=float)

    def costs(tyre: int, stints: int) -> np.ndarray:
        """Cost of driving 0, 1, 2, … laps in so many stints on a tyre."""
        out = np.full(laps + 1, np.inf)
        if stints == 0:
            out[0] = 0
        elif offsets[tyre] is not None:
            once = offsets[tyre] * ages + wears[tyre] * ages * (ages + 1) / 2
            for n in range(stints, laps + 1):
                out[n] = sum(once[k] for k in _stints(n, stints, wears[tyre]))
        return out

    table = {(t, k): costs(t, k) for t in range(len(TYRES)) for k in range(stops + 1)}
    rest = laps - np.add.outer(np.arange(laps + 1), np.arange(laps + 1))
    for used in product(range(stops + 1), repeat=len(TYRES)):
        if sum(used) != stops + 1 or max(used) == stops + 1:
            continue
        hard, medium, soft = (table[t, k] for t, k in enumerate(used))
        total = np.where(rest >= 0, np.add.outer(hard, medium) + soft[rest.clip(min=0)], np.inf)
        least = total.min()
        if least == np.inf or least > best + SAME_COST:
            continue
        if least < best - SAME_COST:
            texts = []
        best = min(best, least)
        for a, b in np.argwhere(total <= least + SAME_COST).tolist():
            split = zip(TYRES, used, (a, b, laps - a - b), wears, strict=True)
            texts.append("-".join(f"{t}:{n}" for t, k, m, w in split if k for n in _stints(m, k, w)))
    return (float(best), min(texts)) if texts else None


def race_models(enriched: DataFrame, selected: DataFrame) -> DataFrame:
    """Per race its length in ``laps``, its track's tyre model and its ``pit_loss_time``.

    ``selected`` is the race laps before the lap-time filter, which tell a race's length.
    Races at tracks whose laps do not tell wear from fuel have no rows.
    """
    laps = undisturbed_laps(enriched)
    lengths = (
        selected.where("Driver IS NOT NULL AND LapNumber IS NOT NULL AND Time IS NOT NULL")
        .groupBy(*RACE)
        .agg(F.max("LapNumber").cast("int").alias("laps"))
    )
    races = laps.select(*RACE, "track_id").distinct().join(lengths, RACE).join(tyre_model(laps), "track_id")
    return attach_circuits(races).select(*RACE, "laps", "offsets", "wears", "pit_loss_time")


def best_pit_plans(models: DataFrame) -> DataFrame:
    """The cheapest plan of each race with one, two and three stops, and what it loses on the best of them."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for race in batch.itertuples():
                offsets, wears = ([None if v is None or np.isnan(v) else v for v in c] for c in (race.offsets, race.wears))
                plans = {s: cheapest_plan(race.laps, s, offsets, wears) for s in range(1, MOST_STOPS + 1)}
                plans = {s: (p[0] + s * race.pit_loss_time, p[1]) for s, p in plans.items() if p}
                least = min((cost for cost, _ in plans.values()), default=0.0)
                rows += [(race.season, race.event_name, s, race.laps, p, c - least) for s, (c, p) in plans.items()]
            yield pd.DataFrame(rows, columns=["season", "event_name", "stops", "laps", "plan", "loss"])

    return models.mapInPandas(
        search, "season int, event_name string, stops int, laps int, plan string, loss double"
    )


def _cost(stints: Column) -> Column:
    """Seconds that ``stints`` (an array of ``tyre`` and ``n`` laps) and the stops between them cost;
    NULL where the track's laps do not tell a tyre."""
    def stint(s: Column) -> Column:
        tyre = F.array_position(F.array(*map(F.lit, TYRES)), s["tyre"]).cast("int")
        offset, wear = (F.when(tyre > 0, F.get(F.col(c), tyre - 1)) for c in ("offsets", "wears"))
        return offset * s["n"] + wear * s["n"] * (s["n"] + 1) / 2

    stops = (F.size(stints) - 1) * F.col("pit_loss_time")
    return F.aggregate(stints, stops.cast("double"), lambda total, s: total + stint(s))


def replay(selected: DataFrame, models: DataFrame, plans: DataFrame) -> DataFrame:
    """Where each driver would have finished on the ``plan`` that ``plans`` names for the race.

    The rivals' races stay as they were. Drivers who were lapped, and those who used a
    tyre that the track's model lacks, have no new time.
    """
    stops = (
        pit_stops(selected)
        .where("lap IS NOT NULL")
        .groupBy(*RACE, "Driver")
        .agg(F.array_sort(F.collect_list(F.struct("stop", "lap"))).alias("_stops"))
    )
    # A stop after the last timed lap begins a stint without laps.
    at = F.transform(
        F.coalesce(F.col("_stops.lap"), F.array().cast("array<int>")), lambda lap: F.least(lap, F.col("laps") + 1)
    )
    driven = F.arrays_zip(
        F.split("strategy", "-").alias("tyre"),
        F.zip_with(
            F.concat(at, F.array(F.col("laps") + 1)), F.concat(F.array(F.lit(1)), at), lambda end, start: end - start
        ).alias("n"),
    )
    planned = F.transform(
        F.split("plan", "-"),
        lambda s: F.struct(F.split(s, ":")[0].alias("tyre"), F.split(s, ":")[1].cast("int").alias("n")),
    )
    results = (
        race_classification(selected)
        .join(stops, [*RACE, "Driver"], "left")
        .withColumn("driven", driven)
        .drop("laps")
        .join(models.drop("laps"), RACE)
        .join(plans.select(*RACE, "plan"), RACE)
    )
    lost = F.when(F.col("laps_down") == 0, F.round(_cost(F.col("driven")) - _cost(planned), 3))
    timed = materialize(results.select(*RACE, "Driver", "place", "finish_time", "laps_down", lost.alias("time_lost")))
    timed = timed.withColumn("new_time", F.col("finish_time") - F.col("time_lost"))
    # Old and new times in one order; a new time comes before the equal old ones.
    finishes = timed.where("laps_down = 0").select(*RACE, F.col("finish_time").alias("t"), F.lit(1).alias("old"))
    asked = timed.where("new_time IS NOT NULL").select(*RACE, F.col("new_time").alias("t"), F.lit(0).alias("old"))
    order = Window.partitionBy(*RACE).orderBy("t", "old").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = (
        finishes.unionByName(asked.distinct())
        .withColumn("ahead", F.sum("old").over(order))
        .where("old = 0")
        .select(*RACE, F.col("t").alias("new_time"), "ahead")
    )
    itself = (F.col("finish_time") < F.col("new_time")).cast("int")
    return timed.join(ahead, [*RACE, "new_time"], "left").select(
        *RACE, "Driver", "place", "finish_time", "time_lost", "new_time",
        (F.col("ahead") - itself + 1).cast("int").alias("new_place"),
    )


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    enriched = enriched_from_folder(spark, folder, lap_columns=("PitInTime", "PitOutTime", "TrackStatus"))
    selected = race_laps(spark, folder)
    return selected, race_models(enriched, selected)


def run_best_pit_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest pit plans of every race of a landing folder."""
    return best_pit_plans(_inputs(spark, folder)[1])


def run_strategy_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Every race of a landing folder with each driver in turn on the race's cheapest plan."""
    selected, models = _inputs(spark, folder)
    models = materialize(models)
    best = best_pit_plans(models).where("loss = 0").groupBy(*RACE).agg(F.min_by("plan", "stops").alias("plan"))
    return replay(selected, models, best)
