"""Pace ratings of drivers who need not have run the same races.

The logarithm of a lap time is a race's effect plus a driver's, fitted by least
squares over all unflagged laps of a season. Laps count only through their number and
sum per race and driver. Solving for the drivers first leaves one equation per race,
whose coefficients are sums over drivers; Spark adds them up, and what is left to
solve for a season is as small as its calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.operators.filters import unflagged_laps
from lapforge.plans.enrich import enriched_from_folder
from lapforge.session import materialize

EFFECTS = "season int, race string, effect double, group string"


def solve_races(equations: pd.DataFrame) -> pd.DataFrame:
    """Effects of a season's races, from rows ``race``, ``other`` (NULL: right side) and ``value``.

    Races that share drivers, directly or through other races, form a group named by
    its first race; effects of different groups do not compare.
    """
    right = equations[equations["other"].isna()].set_index("race")["value"]
    races = sorted(right.index)
    number = {r: i for i, r in enumerate(races)}
    pairs = equations[equations["other"].notna()]
    matrix = np.zeros((len(races), len(races)))
    matrix[pairs["race"].map(number), pairs["other"].map(number)] = pairs["value"]
    met = np.zeros_like(matrix, dtype=bool)
    met[pairs["race"].map(number), pairs["other"].map(number)] = True
    effect, group = np.zeros(len(races)), np.full(len(races), -1)
    for i in range(len(races)):
        if group[i] >= 0:
            continue
        members, found = np.zeros(len(races), dtype=bool), met[i].copy()
        found[i] = True
        while (found & ~members).any():
            members, found = found, found | met[found].any(axis=0)
        at = np.flatnonzero(members)
        group[at] = i
        # The first race is the group's zero.
        rest = at[1:]
        effect[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], right.loc[[races[k] for k in rest]].to_numpy())
    return pd.DataFrame(
        {"season": equations["season"].iloc[0], "race": races, "effect": effect, "group": [races[g] for g in group]}
    )


def driver_pace_rating(enriched: DataFrame) -> DataFrame:
    """Pace of each driver over a season, relative to the average driver they can be compared with."""
    cells = materialize(
        unflagged_laps(enriched)
        .where("Driver IS NOT NULL")
        .groupBy("season", F.col("event_name").alias("race"), "Driver")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("LapTime")).alias("s"))
    )
    drivers = cells.groupBy("season", "Driver").agg(
        F.sum("n").alias("laps"), F.sum("s").alias("total"), F.collect_list(F.struct("race", "n", "s")).alias("races")
    )
    # A driver's races are at most the season's calendar.
    each = drivers.select("season", "laps", "total", F.explode("races").alias("a"), "races")
    right = each.select("season", "a.race", F.lit(None).cast("string").alias("other"), (F.col("a.s") - F.col("a.n") * F.col("total") / F.col("laps")).alias("value"))
    left = each.select("season", "laps", "a", F.explode("races").alias("b")).select(
        "season",
        "a.race",
        F.col("b.race").alias("other"),
        (F.when(F.col("a.race") == F.col("b.race"), F.col("a.n")).otherwise(0) - F.col("a.n") * F.col("b.n") / F.col("laps")).alias("value"),
    )
    equations = left.unionByName(right).groupBy("season", "race", "other").agg(F.sum("value").alias("value"))
    races = equations.groupBy("season").applyInPandas(solve_races, EFFECTS)
    rated = (
        cells.join(races, ["season", "race"])
        .groupBy("season", "Driver", "group")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.sum("n").alias("laps"),
            (F.sum(F.col("s") - F.col("n") * F.col("effect")) / F.sum("n")).alias("effect"),
        )
    )
    rated = materialize(rated)
    groups = rated.groupBy("season", "group").agg(F.count(F.lit(1)).alias("group_size"), F.avg("effect").alias("middle"))
    return rated.join(groups, ["season", "group"]).select(
        "season", "Driver", "races", "laps", "group_size", F.exp(F.col("effect") - F.col("middle")).alias("rating")
    )


def run_driver_pace_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Pace rating of every driver and season of a landing folder."""
    return driver_pace_rating(enriched_from_folder(spark, folder, lap_columns=()))
