"""Race times under chosen pit strategies, forecast before the race is run.

A forecast knows only earlier seasons. The pace of a track is the mean of its
unflagged laps in them, and its distance that of its latest race. How a tyre and its
age shift a lap against the race's mean is learned over all tracks together, as a
share of the lap: one track and season rarely shows all tyres.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.functions import track_id
from lapforge.operators.circuits import attach_circuits
from lapforge.operators.filters import selected_weekends
from lapforge.plans.enrich import enrich_laps
from lapforge.plans.models import race_compound_stats, races_from_stats
from lapforge.session import materialize
from lapforge.sources import read_inputs

DRY_TYRES = ("soft", "medium", "hard")
# Every way to run two or three stints on at least two kinds of dry tyre.
STRATEGIES = tuple("-".join(s) for n in (2, 3) for s in product(DRY_TYRES, repeat=n) if len(set(s)) > 1)
# Stints longer than any learned from would otherwise stretch a tyre's line without end.
MOST_TYRE_EFFECT = 0.1


def _for_later_seasons(rows: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Each row once for every later one of ``seasons``, which becomes its ``season``."""
    later = F.filter(F.array(*[F.lit(s) for s in seasons]), lambda s: s > F.col("_past"))
    past = rows.withColumnRenamed("season", "_past")
    return past.withColumn("season", F.explode(later))


def tyre_lines(stats: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Per season to forecast and compound, a lap's excess over its race's mean as a share
    of that mean: ``offset`` plus ``slope`` times the lap of the stint."""
    means = races_from_stats(stats).select("season", "event_name", F.col("race_mean").alias("m"))
    per_race = stats.where("_tn > 0").join(means, ["season", "event_name"]).select(
        "season",
        "compound_normalized",
        F.col("_tn").cast("double").alias("n"),
        F.col("_tx").alias("x"),
        F.col("_txx").alias("xx"),
        (F.col("_ty") / F.col("m") - F.col("_tn")).alias("y"),
        (F.col("_txy") / F.col("m") - F.col("_tx")).alias("xy"),
    )
    names = ["n", "x", "xx", "y", "xy"]
    by_season = per_race.groupBy("season", "compound_normalized").agg(*[F.sum(c).alias(c) for c in names])
    sums = (
        _for_later_seasons(by_season, seasons)
        .groupBy("season", "compound_normalized")
        .agg(*[F.sum(c).alias(c) for c in names])
    )
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread > 1e-9, (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread).otherwise(0.0)
    return sums.withColumn("slope", slope).select(
        "season",
        F.col("compound_normalized").alias("tyre"),
        ((F.col("y") - F.col("slope") * F.col("x")) / F.col("n")).alias("offset"),
        "slope",
    )


def known_tracks(stats: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Per season to forecast and track: pace over all earlier seasons, distance of the latest."""
    by_season = stats.groupBy("season", "track_id").agg(
        F.max("_last_lap").alias("laps"), F.sum("_cy").alias("seconds"), F.sum("_cn").alias("n")
    )
    return (
        _for_later_seasons(by_season, seasons)
        .groupBy("season", "track_id")
        .agg(
            F.max_by("laps", "_past").cast("int").alias("laps"),
            F.try_divide(F.sum("seconds"), F.sum("n").cast("double")).alias("pace"),
        )
    )


def forecast_races(enriched: DataFrame, schedule: DataFrame, strategies: Sequence[str] = STRATEGIES) -> DataFrame:
    """Race time of every conventional weekend of the calendar, run or not, under each strategy.

    A strategy lists its tyres joined by '-'; its stints are as even as can be. Tracks
    without earlier laps get no forecast.
    """
    stats = materialize(race_compound_stats(enriched))
    weekends = selected_weekends(schedule)
    seasons = sorted(r["season"] for r in weekends.select("season").distinct().collect() if r["season"] is not None)
    races = attach_circuits(weekends.withColumn("track_id", track_id("event_name"))).drop("track_length_km")
    known = known_tracks(stats, seasons)

    tyres = F.split("strategy", "-")
    planned = (
        races.join(known, ["season", "track_id"], "left")
        .withColumn("strategy", F.explode(F.array(*[F.lit(s) for s in strategies])))
        .withColumn("stops", F.size(tyres) - 1)
        .select("*", F.posexplode(tyres).alias("stint", "tyre"))
    )
    stints = F.col("stops") + 1
    length = F.floor(F.col("laps") / stints) + F.when(F.col("stint") < F.col("laps") % stints, 1).otherwise(0)
    effect = F.coalesce(F.col("offset") + F.col("slope") * (length + 1) / 2, F.lit(0.0))
    bounded = F.greatest(F.lit(-MOST_TYRE_EFFECT), F.least(F.lit(MOST_TYRE_EFFECT), effect))
    timed = (
        planned.join(tyre_lines(stats, seasons), ["season", "tyre"], "left")
        .groupBy("season", "event_name", "track_id", "strategy", "stops", "laps", "pace", "pit_loss_time")
        .agg(F.sum(length * F.col("pace") * (1 + bounded)).alias("driving"))
        .withColumn("race_time", F.col("driving") + F.col("stops") * F.col("pit_loss_time"))
    )
    order = Window.partitionBy("season", "event_name").orderBy("race_time")
    return timed.select(
        "season",
        "event_name",
        "track_id",
        "strategy",
        "stops",
        "laps",
        "pace",
        "race_time",
        F.when(F.col("race_time").isNotNull(), F.rank().over(order)).alias("place"),
    )


def run_race_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of every race in the calendar of a landing folder."""
    schedule, laps, weather = read_inputs(spark, folder)
    return forecast_races(enrich_laps(laps, schedule, weather, lap_columns=()), schedule)
