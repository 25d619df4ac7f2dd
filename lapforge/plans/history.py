"""How the archive's figures change: with late records, and from season to season.

The summary of a race as of a day differs from the final one by the records that
landed later. Laps, their sum and the fastest only ever gain records, so they are
running totals over landing days. Safety-car laps depend on the laps around them, so
a driver's laps are flagged anew for each day on which that driver's records landed,
and a race adds up what changed for its drivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.functions import ns_to_seconds, plausible_lap, track_id
from lapforge.operators import windows
from lapforge.operators.copies import expand_copies
from lapforge.operators.filters import scheduled_laps, unflagged_laps
from lapforge.plans.enrich import enriched_from_folder, flag_records, malformed_lap
from lapforge.plans.sql import ENRICHED_LAPS_SQL, TRACKS_CTE, enriched_query, track_id_sql
from lapforge.schemas import SESSION_KEY
from lapforge.sources import read_laps, read_schedule, table_path

RACE = ["season", "event_name"]


def _safety_car_changes(landed: DataFrame) -> DataFrame:
    """By how many safety-car laps each landing day changes its race."""
    driven = landed.where("Driver IS NOT NULL")
    days = driven.select(*SESSION_KEY, "Driver", F.col("day").alias("as_of")).distinct()
    versions = driven.join(days, [*SESSION_KEY, "Driver"]).where("day <= as_of")
    # A driver as known on one day has a lap sequence of its own.
    versions = versions.withColumn("Driver", F.struct("Driver", "as_of")).drop("as_of", "day")
    rows = expand_copies(flag_records(versions))
    counts = rows.groupBy(*RACE, "Driver").agg(
        F.count_if(windows.safety_car_flag() & plausible_lap(windows.VALUE)).alias("n")
    )
    by_driver = Window.partitionBy(*RACE, "Driver.Driver").orderBy("Driver.as_of")
    change = F.col("n") - F.lag("n", 1, 0).over(by_driver)
    changes = counts.select(*RACE, F.col("Driver.as_of").alias("day"), change.alias("sc"))
    return changes.groupBy(*RACE, "day").agg(F.sum("sc").alias("sc"))


def race_summary_history(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """The race summary after each day on which records of a race landed.

    A state holds from its landing day to the day before the next one. A race has no
    state while it has no lap that counts, nor once it holds a malformed record.
    Records without an arrival time belong to no day and are left out.
    """
    selected = scheduled_laps(laps, schedule).where("ingested_at IS NOT NULL")
    landed = selected.select(
        "lap_seq", *SESSION_KEY, "Driver", "LapNumber", "Stint", "LapTime", F.to_date("ingested_at").alias("day")
    )
    seconds = ns_to_seconds("LapTime")
    counted = F.when(plausible_lap(seconds), seconds)
    days = landed.groupBy(*RACE, "day").agg(
        F.count(counted).alias("n"),
        F.sum(counted).alias("total"),
        F.min(counted).alias("best"),
        F.bool_or(malformed_lap(landed)).alias("bad"),
    )
    by_day = Window.partitionBy(*RACE).orderBy("day")
    states = days.join(_safety_car_changes(landed), [*RACE, "day"], "left").select(
        "season",
        track_id("event_name").alias("track_id"),
        "event_name",
        F.col("day").alias("from_date"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("to_date"),
        F.sum("n").over(by_day).alias("total_laps"),
        F.sum("total").over(by_day).alias("_total"),
        F.min("best").over(by_day).alias("fastest_lap"),
        F.coalesce(F.sum("sc").over(by_day), F.lit(0)).cast("long").alias("sc_laps"),
        F.bool_or("bad").over(by_day).alias("_bad"),
    )
    return states.where("NOT _bad AND total_laps > 0").select(
        "season", "track_id", "event_name", "from_date", "to_date", "total_laps",
        (F.col("_total") / F.col("total_laps")).alias("avg_lap"), "fastest_lap", "sc_laps",
    )


# Every race is copied once per landing day, named for both, and enriched as a race of its own.
RACE_SUMMARY_HISTORY_SQL = f"""
WITH {TRACKS_CTE},
days AS (
    SELECT season, event_name, day, day_after - 1 AS to_date FROM (
        SELECT *, lead(day) OVER (PARTITION BY season, event_name ORDER BY day) AS day_after
        FROM (SELECT DISTINCT season, event_name, CAST(ingested_at AS DATE) AS day FROM lap_timing WHERE session_type = 'R'))),
landed AS (
    SELECT l.* REPLACE (l.event_name || '|' || d.day AS event_name) FROM lap_timing l
    JOIN days d ON d.season = l.season AND d.event_name = l.event_name AND CAST(l.ingested_at AS DATE) <= d.day),
listed AS (
    SELECT s.* REPLACE (s.EventName || '|' || d.day AS EventName) FROM event_schedule s
    JOIN days d ON d.season = s.season AND d.event_name = s.EventName),
e AS ({ENRICHED_LAPS_SQL.replace("lap_timing", "landed").replace("event_schedule", "listed")})
SELECT d.season, {track_id_sql("d.event_name")} AS track_id, d.event_name, d.day AS from_date, d.to_date,
    count(*) AS total_laps, avg(LapTime) AS avg_lap, min(LapTime) AS fastest_lap,
    count(*) FILTER (WHERE is_safety_car) AS sc_laps
FROM e JOIN days d ON e.season = d.season AND e.event_name = d.event_name || '|' || d.day
GROUP BY d.season, d.event_name, d.day, d.to_date
"""


def track_pace_change(enriched: DataFrame) -> DataFrame:
    """Median unflagged pace and weather of each track and season beside those of the season before it there."""
    rain = F.try_divide(F.count_if("Rainfall").cast("double"), F.count("Rainfall").cast("double"))
    seasons = (
        unflagged_laps(enriched)
        .groupBy("track_id", "season")
        .agg(
            F.percentile("LapTime", F.lit(0.5)).alias("median_lap"),
            F.avg("TrackTemp").alias("track_temp"),
            rain.alias("rain_share"),
        )
    )
    before = Window.partitionBy("track_id").orderBy("season")
    measures = ("season", "median_lap", "track_temp", "rain_share")
    paired = seasons.withColumns({f"prev_{c}": F.lag(c).over(before) for c in measures}).where("prev_season IS NOT NULL")
    return paired.select(
        "track_id", "season", "prev_season", "median_lap", "prev_median_lap",
        (F.col("median_lap") - F.col("prev_median_lap")).alias("change"),
        "track_temp", "prev_track_temp", "rain_share", "prev_rain_share",
    )


TRACK_PACE_CHANGE_SQL = enriched_query(
    """
, t AS (
    SELECT track_id, season, median(LapTime) AS m, avg(TrackTemp) AS temp,
        CAST(count(*) FILTER (WHERE Rainfall) AS DOUBLE) / nullif(count(Rainfall), 0) AS rain
    FROM e WHERE NOT is_outlier AND NOT is_safety_car GROUP BY ALL)
SELECT a.track_id, a.season, b.season AS prev_season, a.m AS median_lap, b.m AS prev_median_lap, a.m - b.m AS change,
    a.temp AS track_temp, b.temp AS prev_track_temp, a.rain AS rain_share, b.rain AS prev_rain_share
FROM t a JOIN t b ON a.track_id = b.track_id
    AND b.season = (SELECT max(c.season) FROM t c WHERE c.track_id = a.track_id AND c.season < a.season)
"""
)


def run_race_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that the race summary of a landing folder has had."""
    laps = read_laps(spark, table_path(folder, "lap_timing"))
    return race_summary_history(laps, read_schedule(spark, table_path(folder, "event_schedule")))


def run_track_pace_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of pace per track and season, from the enriched race laps of a landing folder."""
    return track_pace_change(enriched_from_folder(spark, folder, lap_columns=()))
