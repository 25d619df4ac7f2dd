"""Race analyses over the enriched lap table.

"Unflagged" laps are enriched laps with neither the outlier nor the
safety-car flag: the laps that show a car's racing pace. Group keys are always
at least (session, driver) or (track, ...) with a partial aggregation in front,
so no group is gathered on one task before it is reduced; rankings over a hot
key run in two phases (local top-k per hash bucket, then global).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.functions import compound_normalized, ns_to_seconds, track_id
from lapforge.operators.circuits import attach_circuits
from lapforge.operators.filters import scheduled_laps, unflagged_laps
from lapforge.operators.windows import CHUNK_KEYS, CHUNK_SPAN, HOT_SEQUENCE_ROWS, with_chunk_keys
from lapforge.plans.enrich import enriched_from_folder
from lapforge.plans.sql import enriched_query, scanned_query
from lapforge.schemas import SESSION_KEY
from lapforge.session import materialize
from lapforge.sources import read_laps, read_schedule, table_path

K = list(SESSION_KEY)


def _unflagged(c: Column) -> Column:
    return F.when(~F.col("is_outlier") & ~F.col("is_safety_car"), c)


def driver_session_pace(enriched: DataFrame) -> DataFrame:
    """Per session and driver: laps, unflagged laps, their best, median and mean time."""
    t = _unflagged(F.col("LapTime"))
    return (
        enriched.where(F.col("Driver").isNotNull())
        .groupBy(*K, "Driver")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.count(t).alias("clean_laps"),
            F.min(t).alias("best_lap"),
            F.percentile(t, F.lit(0.5)).alias("median_lap"),
            F.avg(t).alias("mean_lap"),
        )
    )


DRIVER_SESSION_PACE_SQL = enriched_query(
    """
SELECT season, event_name, session_type, Driver, count(*) AS laps,
    count(*) FILTER (WHERE NOT is_outlier AND NOT is_safety_car) AS clean_laps,
    min(LapTime) FILTER (WHERE NOT is_outlier AND NOT is_safety_car) AS best_lap,
    median(LapTime) FILTER (WHERE NOT is_outlier AND NOT is_safety_car) AS median_lap,
    avg(LapTime) FILTER (WHERE NOT is_outlier AND NOT is_safety_car) AS mean_lap
FROM e WHERE Driver IS NOT NULL GROUP BY ALL
"""
)


def stint_summary(enriched: DataFrame) -> DataFrame:
    """Per driver stint: compounds used, laps, lap range, longest stint position, unflagged pace."""
    return (
        enriched.where(F.col("Driver").isNotNull() & F.col("Stint").isNotNull())
        .groupBy(*K, "Driver", "Stint")
        .agg(
            F.array_sort(F.collect_set("compound_normalized")).alias("compounds"),
            F.count(F.lit(1)).alias("laps"),
            F.min("LapNumber").alias("first_lap"),
            F.max("LapNumber").alias("last_lap"),
            F.max("stint_lap").alias("max_stint_lap"),
            F.avg(_unflagged(F.col("LapTime"))).alias("mean_lap"),
        )
    )


STINT_SUMMARY_SQL = enriched_query(
    """
SELECT season, event_name, session_type, Driver, Stint,
    list_sort(list_distinct(list(compound_normalized))) AS compounds, count(*) AS laps,
    min(LapNumber) AS first_lap, max(LapNumber) AS last_lap, max(stint_lap) AS max_stint_lap,
    avg(LapTime) FILTER (WHERE NOT is_outlier AND NOT is_safety_car) AS mean_lap
FROM e WHERE Driver IS NOT NULL AND Stint IS NOT NULL GROUP BY ALL
"""
)


def tyre_degradation_curve(enriched: DataFrame) -> DataFrame:
    """Mean unflagged lap time and fuel load per track, compound and lap of stint."""
    return (
        unflagged_laps(enriched)
        .where(F.col("stint_lap").isNotNull())
        .groupBy("track_id", "compound_normalized", "stint_lap")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("LapTime").alias("mean_lap"),
            F.avg("fuel_estimate").alias("mean_fuel"),
        )
    )


TYRE_DEGRADATION_CURVE_SQL = enriched_query(
    """
SELECT track_id, compound_normalized, stint_lap, count(*) AS laps, avg(LapTime) AS mean_lap,
    avg(fuel_estimate) AS mean_fuel
FROM e WHERE NOT is_outlier AND NOT is_safety_car AND stint_lap IS NOT NULL GROUP BY ALL
"""
)


def fastest_lap_per_session(enriched: DataFrame) -> DataFrame:
    """Fastest lap of each session with its driver(s), ties kept, copies once.

    The laps are reduced once to the best time per (session, driver, lap,
    compound), which is materialised; the session minimum and the laps that
    reach it are then found on that small table.
    """
    per_lap = materialize(
        enriched.where(F.col("Driver").isNotNull() & F.col("LapTime").isNotNull())
        .groupBy(*K, "Driver", "LapNumber", "compound_normalized")
        .agg(F.min("LapTime").alias("LapTime"))
    )
    session_best = per_lap.groupBy(*K).agg(F.min("LapTime").alias("LapTime"))
    return (
        per_lap.join(session_best, [*K, "LapTime"], "left_semi")
        .groupBy(*K, "Driver", "LapNumber")
        .agg(F.min("LapTime").alias("LapTime"), F.min("compound_normalized").alias("compound_normalized"))
    )


FASTEST_LAP_PER_SESSION_SQL = enriched_query(
    """
SELECT season, event_name, session_type, Driver, LapNumber, min(LapTime) AS LapTime,
    min(compound_normalized) AS compound_normalized
FROM e
WHERE Driver IS NOT NULL AND LapTime = (
    SELECT min(x.LapTime) FROM e x WHERE x.Driver IS NOT NULL AND x.season = e.season
      AND x.event_name = e.event_name AND x.session_type = e.session_type)
GROUP BY ALL
"""
)


def top_laps_per_track(enriched: DataFrame, k: int = 10, buckets: int = 4096) -> DataFrame:
    """The k fastest distinct lap records per track, ties at the cut included.

    A record ranked within k at its track is also ranked within k inside any
    subset holding it, so ranking first inside (track, hash bucket of record)
    keeps every answer while bounding the rows the final per-track ranking sees
    to k times the bucket count plus ties. Many buckets keep the first ranking
    small even for a track that holds a large share of all laps.
    """
    cols = ["track_id", "lap_seq", "season", "event_name", "Driver", "LapNumber", "LapTime"]
    records = enriched.where(F.col("LapTime").isNotNull()).groupBy(*cols).agg(F.lit(1).alias("_one"))
    bucket = F.pmod(F.xxhash64("lap_seq"), F.lit(buckets))
    local = records.withColumn("_b", bucket).withColumn(
        "_r", F.rank().over(Window.partitionBy("track_id", "_b").orderBy("LapTime"))
    )
    cands = local.where(F.col("_r") <= k)
    ranked = cands.withColumn("rank", F.rank().over(Window.partitionBy("track_id").orderBy("LapTime")))
    return ranked.where(F.col("rank") <= k).select(
        "track_id", F.col("rank").cast("int").alias("rank"), *cols[1:]
    )


TOP_LAPS_PER_TRACK_SQL = enriched_query(
    """
SELECT track_id, CAST(rank AS INTEGER) AS rank, lap_seq, season, event_name, Driver, LapNumber, LapTime
FROM (
    SELECT *, rank() OVER (PARTITION BY track_id ORDER BY LapTime) AS rank
    FROM (SELECT DISTINCT track_id, lap_seq, season, event_name, Driver, LapNumber, LapTime
          FROM e WHERE LapTime IS NOT NULL))
WHERE rank <= 10
"""
)


def theoretical_best_lap(enriched: DataFrame) -> DataFrame:
    """Per session and driver: best sectors, their sum, the best lap and the gap."""
    agg = (
        enriched.where(F.col("Driver").isNotNull())
        .groupBy(*K, "Driver")
        .agg(
            F.min("Sector1Time").alias("best_s1"),
            F.min("Sector2Time").alias("best_s2"),
            F.min("Sector3Time").alias("best_s3"),
            F.min("LapTime").alias("best_lap"),
        )
    )
    theo = F.col("best_s1") + F.col("best_s2") + F.col("best_s3")
    return agg.select(
        *K,
        "Driver",
        "best_s1",
        "best_s2",
        "best_s3",
        theo.alias("theoretical"),
        "best_lap",
        (F.col("best_lap") - theo).alias("gap"),
    )


THEORETICAL_BEST_LAP_SQL = enriched_query(
    """
SELECT season, event_name, session_type, Driver, min(Sector1Time) AS best_s1,
    min(Sector2Time) AS best_s2, min(Sector3Time) AS best_s3,
    min(Sector1Time) + min(Sector2Time) + min(Sector3Time) AS theoretical,
    min(LapTime) AS best_lap,
    min(LapTime) - (min(Sector1Time) + min(Sector2Time) + min(Sector3Time)) AS gap
FROM e WHERE Driver IS NOT NULL GROUP BY ALL
"""
)


def pit_stops(
    selected: DataFrame,
    hot_rows: int | None = HOT_SEQUENCE_ROWS,
    chunk_span: int = CHUNK_SPAN,
) -> DataFrame:
    """Stint changes between consecutive distinct records of a driver's session.

    ``selected`` is lap records as read (before the lap-time filter). Driver
    sequences longer than ``hot_rows`` records are cut into chunks as for the
    lap windows: the record before a chunk's first one comes from a table of
    one row per chunk, and stops are numbered from per-chunk change counts.
    """
    recs = (
        selected.where(F.col("Driver").isNotNull() & F.col("Stint").isNotNull())
        .select(
            *K,
            "Driver",
            "lap_seq",
            F.col("LapNumber").try_cast("int").alias("LapNumber"),
            F.col("Stint").try_cast("int").alias("Stint"),
            compound_normalized("Compound").alias("compound"),
        )
        .distinct()
    )
    if hot_rows is not None:
        long_runs = (
            recs.groupBy(*K, "Driver").count().where(F.col("count") > F.lit(int(hot_rows)))
        )
        if not long_runs.isEmpty():
            hot = long_runs.select(*K, "Driver")
            regular = recs.join(hot, [*K, "Driver"], "left_anti")
            chunked = _chunked_stops(recs.join(hot, [*K, "Driver"], "left_semi"), chunk_span)
            return _with_pit_loss(_whole_stops(regular).unionByName(chunked))
    return _with_pit_loss(_whole_stops(recs))


def _stop_columns(prev_stint: str, prev_compound: str, stop: str) -> list[str]:
    return [
        *K,
        "Driver",
        f"CAST({stop} AS INT) AS stop",
        "LapNumber AS lap",
        f"{prev_stint} AS stint_before",
        "Stint AS stint_after",
        f"{prev_compound} AS compound_before",
        "compound AS compound_after",
    ]


def _whole_stops(recs: DataFrame) -> DataFrame:
    order = "LapNumber ASC NULLS LAST, lap_seq ASC"
    seq = f"PARTITION BY {', '.join(K)}, Driver ORDER BY {order}"
    paired = recs.selectExpr(
        "*", f"lag(Stint) OVER ({seq}) AS _ps", f"lag(compound) OVER ({seq}) AS _pc"
    ).where("_ps IS NOT NULL AND _ps <> Stint")
    numbered = paired.selectExpr("*", f"row_number() OVER ({seq}) AS _stop")
    return numbered.selectExpr(*_stop_columns("_ps", "_pc", "_stop"))


def _chunked_stops(recs: DataFrame, chunk_span: int) -> DataFrame:
    group = [*K, "Driver"]
    g, c = ", ".join(group), ", ".join(CHUNK_KEYS)
    order = "LapNumber ASC NULLS LAST, lap_seq ASC"
    in_chunk = f"PARTITION BY {g}, {c} ORDER BY {order}"
    across = f"PARTITION BY {g} ORDER BY {c}"
    local = with_chunk_keys(recs, chunk_span).selectExpr(
        "*",
        f"row_number() OVER ({in_chunk}) AS _rn",
        f"count(1) OVER (PARTITION BY {g}, {c}) AS _cnt",
        f"lag(Stint) OVER ({in_chunk}) AS _ls",
        f"lag(compound) OVER ({in_chunk}) AS _lc",
    )
    ends = local.where("_rn = _cnt").selectExpr(
        *group,
        *CHUNK_KEYS,
        f"lag(Stint) OVER ({across}) AS _hs",
        f"lag(compound) OVER ({across}) AS _hc",
    )
    linked = local.join(ends, [*group, *CHUNK_KEYS]).selectExpr(
        "*",
        "CASE WHEN _rn = 1 THEN _hs ELSE _ls END AS _ps",
        "CASE WHEN _rn = 1 THEN _hc ELSE _lc END AS _pc",
    ).selectExpr("*", "coalesce(_ps IS NOT NULL AND _ps <> Stint, false) AS _chg")
    counts = linked.groupBy(*group, *CHUNK_KEYS).agg(F.sum(F.col("_chg").cast("long")).alias("_k"))
    offsets = counts.selectExpr(
        *group,
        *CHUNK_KEYS,
        f"coalesce(sum(_k) OVER ({across} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _off",
    )
    changes = linked.where("_chg").join(offsets, [*group, *CHUNK_KEYS])
    numbered = changes.selectExpr("*", f"_off + row_number() OVER ({in_chunk}) AS _stop")
    return numbered.selectExpr(*_stop_columns("_ps", "_pc", "_stop"))


def _with_pit_loss(stops: DataFrame) -> DataFrame:
    with_track = stops.withColumn("track_id", track_id("event_name"))
    return attach_circuits(with_track).drop("track_length_km", "track_id")


PIT_STOP_LAPS_SQL = scanned_query(
    """
, sel AS (
    SELECT DISTINCT season, event_name, session_type, Driver, lap_seq,
        CAST(LapNumber AS INTEGER) AS LapNumber, CAST(Stint AS INTEGER) AS Stint,
        CASE Compound WHEN 'SOFT' THEN 'soft' WHEN 'MEDIUM' THEN 'medium' WHEN 'HARD' THEN 'hard'
            WHEN 'INTERMEDIATE' THEN 'intermediate' WHEN 'WET' THEN 'wet' WHEN 'UNKNOWN' THEN 'unknown'
            ELSE 'unknown' END AS compound
    FROM l WHERE session_type = 'R' AND Driver IS NOT NULL AND Stint IS NOT NULL
      AND (season, event_name) IN (SELECT (season, EventName) FROM event_schedule WHERE EventFormat = 'conventional')
), p AS (
    SELECT *, lag(Stint) OVER w AS stint_before, lag(compound) OVER w AS compound_before
    FROM sel WINDOW w AS (PARTITION BY season, event_name, session_type, Driver
                          ORDER BY LapNumber ASC NULLS LAST, lap_seq)
), tracks(name, pit) AS (VALUES
    ('Bahrain Grand Prix', 22), ('Saudi Arabian Grand Prix', 24), ('Australian Grand Prix', 23),
    ('Japanese Grand Prix', 19), ('Chinese Grand Prix', 22), ('Miami Grand Prix', 18),
    ('Monaco Grand Prix', 16), ('Spanish Grand Prix', 21), ('Canadian Grand Prix', 15),
    ('Austrian Grand Prix', 18), ('British Grand Prix', 20), ('Hungarian Grand Prix', 19),
    ('Belgian Grand Prix', 17), ('Dutch Grand Prix', 20), ('Italian Grand Prix', 19),
    ('Singapore Grand Prix', 22), ('United States Grand Prix', 20), ('Mexican Grand Prix', 18),
    ('Brazilian Grand Prix', 19), ('Las Vegas Grand Prix', 14), ('Qatar Grand Prix', 18),
    ('Abu Dhabi Grand Prix', 20))
SELECT season, event_name, session_type, Driver,
    CAST(row_number() OVER (PARTITION BY season, event_name, session_type, Driver
                            ORDER BY LapNumber ASC NULLS LAST, lap_seq) AS INTEGER) AS stop,
    LapNumber AS lap, stint_before, Stint AS stint_after, compound_before, compound AS compound_after,
    CAST(coalesce((SELECT pit FROM tracks WHERE name = p.event_name), 20) AS BIGINT) AS pit_loss_time
FROM p WHERE stint_before IS NOT NULL AND stint_before <> Stint
"""
)


def session_weather_summary(weather: DataFrame) -> DataFrame:
    """Per session: samples (copies once), air and track temperature ranges, rain share."""
    samples = weather.groupBy(*weather.columns).agg(F.lit(1).alias("_one")).drop("_one")
    rain = F.col("Rainfall")
    return samples.groupBy(*K).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("AirTemp").alias("min_air"),
        F.max("AirTemp").alias("max_air"),
        F.avg("AirTemp").alias("mean_air"),
        F.min("TrackTemp").alias("min_track"),
        F.max("TrackTemp").alias("max_track"),
        F.avg("TrackTemp").alias("mean_track"),
        F.try_divide(F.count_if(rain).cast("double"), F.count(rain).cast("double")).alias("rain_share"),
    )


SESSION_WEATHER_SUMMARY_SQL = """
WITH w AS (
    SELECT DISTINCT ON (sample_id) season, event_name, session_type,
        CASE WHEN CAST(AirTemp AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AirTemp END AS AirTemp,
        CASE WHEN CAST(TrackTemp AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TrackTemp END AS TrackTemp,
        Rainfall
    FROM session_weather)
SELECT season, event_name, session_type, count(*) AS samples, min(AirTemp) AS min_air,
    max(AirTemp) AS max_air, avg(AirTemp) AS mean_air, min(TrackTemp) AS min_track,
    max(TrackTemp) AS max_track, avg(TrackTemp) AS mean_track,
    CAST(count(*) FILTER (WHERE Rainfall) AS DOUBLE) / nullif(count(Rainfall), 0) AS rain_share
FROM w GROUP BY ALL
"""


def rain_pace_split(enriched: DataFrame) -> DataFrame:
    """Unflagged pace per race and rain state (wet, dry, unknown)."""
    rain = F.when(F.col("Rainfall"), "wet").when(~F.col("Rainfall"), "dry").otherwise("unknown")
    return (
        unflagged_laps(enriched)
        .withColumn("rain", rain)
        .groupBy("season", "track_id", "event_name", "rain")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("LapTime").alias("mean_lap"),
            F.avg("TrackTemp").alias("mean_track_temp"),
        )
    )


RAIN_PACE_SPLIT_SQL = enriched_query(
    """
SELECT season, track_id, event_name,
    CASE WHEN Rainfall THEN 'wet' WHEN NOT Rainfall THEN 'dry' ELSE 'unknown' END AS rain,
    count(*) AS laps, avg(LapTime) AS mean_lap, avg(TrackTemp) AS mean_track_temp
FROM e WHERE NOT is_outlier AND NOT is_safety_car GROUP BY ALL
"""
)


def driver_consistency(enriched: DataFrame) -> DataFrame:
    """Per session and driver: unflagged laps, their sample deviation and interquartile range."""
    return (
        unflagged_laps(enriched)
        .where(F.col("Driver").isNotNull())
        .groupBy(*K, "Driver")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.stddev_samp("LapTime").alias("std_lap"),
            (F.percentile("LapTime", F.lit(0.75)) - F.percentile("LapTime", F.lit(0.25))).alias(
                "iqr_lap"
            ),
        )
    )


DRIVER_CONSISTENCY_SQL = enriched_query(
    """
SELECT season, event_name, session_type, Driver, count(*) AS laps, stddev_samp(LapTime) AS std_lap,
    quantile_cont(LapTime, 0.75) - quantile_cont(LapTime, 0.25) AS iqr_lap
FROM e WHERE NOT is_outlier AND NOT is_safety_car AND Driver IS NOT NULL GROUP BY ALL
"""
)


def team_pace_gap(enriched: DataFrame) -> DataFrame:
    """Per session, team and driver: best unflagged lap against the team's best.

    Team figures are an aggregation of the drivers' bests joined back, so no
    step gathers a team's rows on one task.
    """
    best = (
        unflagged_laps(enriched)
        .where(F.col("Team").isNotNull() & F.col("Driver").isNotNull())
        .groupBy(*K, "Team", "Driver")
        .agg(F.min("LapTime").alias("best_lap"))
    )
    team = best.groupBy(*K, "Team").agg(
        F.min("best_lap").alias("team_best"), F.count(F.lit(1)).alias("drivers_in_team")
    )
    return best.join(team, [*K, "Team"]).select(
        *K,
        "Team",
        "Driver",
        "best_lap",
        "team_best",
        (F.col("best_lap") - F.col("team_best")).alias("gap"),
        "drivers_in_team",
    )


TEAM_PACE_GAP_SQL = enriched_query(
    """
SELECT season, event_name, session_type, Team, Driver, best_lap,
    min(best_lap) OVER t AS team_best, best_lap - min(best_lap) OVER t AS gap,
    count(*) OVER t AS drivers_in_team
FROM (SELECT season, event_name, session_type, Team, Driver, min(LapTime) AS best_lap
      FROM e WHERE NOT is_outlier AND NOT is_safety_car AND Team IS NOT NULL AND Driver IS NOT NULL
      GROUP BY ALL)
WINDOW t AS (PARTITION BY season, event_name, session_type, Team)
"""
)


def track_pace_by_season(enriched: DataFrame) -> DataFrame:
    """Median unflagged lap per track and season, and the change from the previous season."""
    per = (
        unflagged_laps(enriched)
        .groupBy("track_id", "season")
        .agg(F.count(F.lit(1)).alias("laps"), F.percentile("LapTime", F.lit(0.5)).alias("median_lap"))
    )
    order = Window.partitionBy("track_id").orderBy("season")
    return per.select(
        "track_id",
        "season",
        "laps",
        "median_lap",
        F.lag("season").over(order).alias("prev_season"),
        (F.col("median_lap") - F.lag("median_lap").over(order)).alias("change"),
    )


TRACK_PACE_BY_SEASON_SQL = enriched_query(
    """
SELECT track_id, season, laps, median_lap, lag(season) OVER w AS prev_season,
    median_lap - lag(median_lap) OVER w AS change
FROM (SELECT track_id, season, count(*) AS laps, median(LapTime) AS median_lap
      FROM e WHERE NOT is_outlier AND NOT is_safety_car GROUP BY ALL)
WINDOW w AS (PARTITION BY track_id ORDER BY season)
"""
)


def safety_car_lap_counts(enriched: DataFrame) -> DataFrame:
    """Per session and lap number with a safety-car lap: drivers on the lap, flagged drivers, share."""
    agg = (
        enriched.where(F.col("LapNumber").isNotNull())
        .groupBy(*K, "LapNumber")
        .agg(
            F.count_distinct("Driver").alias("drivers"),
            F.count_distinct(F.when(F.col("is_safety_car"), F.col("Driver"))).alias("flagged"),
            F.max(F.col("is_safety_car").cast("int")).alias("_any"),
        )
    )
    return agg.where(F.col("_any") == 1).select(
        *K,
        "LapNumber",
        "drivers",
        "flagged",
        F.try_divide(F.col("flagged").cast("double"), F.col("drivers").cast("double")).alias("share"),
    )


SAFETY_CAR_LAP_COUNTS_SQL = enriched_query(
    """
SELECT season, event_name, session_type, LapNumber, count(DISTINCT Driver) AS drivers,
    count(DISTINCT Driver) FILTER (WHERE is_safety_car) AS flagged,
    CAST(count(DISTINCT Driver) FILTER (WHERE is_safety_car) AS DOUBLE) / nullif(count(DISTINCT Driver), 0) AS share
FROM e WHERE LapNumber IS NOT NULL GROUP BY ALL HAVING bool_or(is_safety_car)
"""
)


# Places are ranked inside clock buckets of this many nanoseconds first.
CLOCK_BUCKET_NS = 1_000_000


def lap_clocks(selected: DataFrame) -> DataFrame:
    """Session clock ``_t`` (nanoseconds) at which each driver completed each lap."""
    timed = F.col("Driver").isNotNull() & F.col("LapNumber").isNotNull() & F.col("Time").isNotNull()
    return (
        selected.where(timed)
        .select(*K, "Driver", F.col("LapNumber").try_cast("int").alias("LapNumber"), "Time")
        .groupBy(*K, "Driver", "LapNumber")
        .agg(F.min("Time").alias("_t"))
    )


def gap_to_leader(selected: DataFrame, bucket_ns: int = CLOCK_BUCKET_NS) -> DataFrame:
    """Per session, driver and lap: clock at lap end, gap to the lap's leader, place on the lap.

    ``selected`` is lap records as read (before the lap-time filter).
    """
    secs = ns_to_seconds("_t")
    return with_places(lap_clocks(selected), [*K, "LapNumber"], "_t", bucket_ns).select(
        *K,
        "Driver",
        "LapNumber",
        secs.alias("Time"),
        (secs - ns_to_seconds("_first")).alias("gap"),
        F.col("_place").cast("int").alias("place"),
    )


def with_places(rows: DataFrame, group: list[str], value: str, width: float) -> DataFrame:
    """``rows`` with their ``_place`` by ``value`` in their group and its least value ``_first``.

    A place is one plus the rows of earlier buckets of ``width`` plus the rows
    of its own bucket with a smaller value, so no task gathers a whole group.
    Equal values share a place; NULL group keys form a group.
    """
    rows = materialize(rows.withColumn("_b", F.floor(F.col(value) / F.lit(width))))
    everything = Window.partitionBy(*group)
    earlier = everything.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy(*group, "_b")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_least"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_first", F.min("_least").over(everything))
    )
    ranked = rows.withColumn("_rank", F.rank().over(Window.partitionBy(*group, "_b").orderBy(value)))
    same = F.expr(" AND ".join(f"r.`{k}` <=> b.`{k}`" for k in [*group, "_b"]))
    return ranked.alias("r").join(buckets.alias("b"), same).select(
        "r.*", "b._first", (F.col("b._before") + F.col("r._rank")).alias("_place")
    )


GAP_TO_LEADER_SQL = scanned_query(
    """
, d AS (
    SELECT season, event_name, session_type, Driver, CAST(LapNumber AS INTEGER) AS LapNumber, min(Time) AS t
    FROM l WHERE session_type = 'R' AND Driver IS NOT NULL AND LapNumber IS NOT NULL AND Time IS NOT NULL
      AND (season, event_name) IN (SELECT (season, EventName) FROM event_schedule WHERE EventFormat = 'conventional')
    GROUP BY ALL)
SELECT season, event_name, session_type, Driver, LapNumber, t / 1e9 AS Time,
    t / 1e9 - min(t) OVER w / 1e9 AS gap, CAST(rank() OVER (w ORDER BY t) AS INTEGER) AS place
FROM d WINDOW w AS (PARTITION BY season, event_name, session_type, LapNumber)
"""
)


def driver_season_summary(enriched: DataFrame) -> DataFrame:
    """Per season and driver: races, laps, flagged laps, and unflagged pace relative to
    each session's median (1.0 = the session median).

    The laps are reduced once, with grouping sets, to per-session medians and
    per (driver, session) sums, materialised; only those small tables are
    joined, since a
    driver's mean of lap / session median is the sum over sessions of the
    session's lap-time sum divided by its median, over the driver's clean laps.
    """
    clean = ~F.col("is_outlier") & ~F.col("is_safety_car")
    reduced = materialize(
        enriched.withColumn("_driver", F.coalesce(F.col("Driver"), F.lit("")))
        .withColumn("_has_driver", F.col("Driver").isNotNull())
        .groupingSets([["_has_driver", "_driver", *K], K], "_has_driver", "_driver", *K)
        .agg(
            F.grouping_id().alias("_gid"),
            F.percentile(F.when(clean, F.col("LapTime")), F.lit(0.5)).alias("_med"),
            F.count(F.lit(1)).alias("_laps"),
            F.count_if("is_safety_car").alias("_sc"),
            F.count_if("is_outlier").alias("_out"),
            F.count_if(clean).alias("_cn"),
            F.sum(F.when(clean, F.col("LapTime"))).alias("_cy"),
        )
    )
    medians = reduced.where(F.col("_gid") != 0).select(*K, "_med")
    per_session = reduced.where((F.col("_gid") == 0) & F.col("_has_driver")).select(
        F.col("_driver").alias("Driver"), *K, "_laps", "_sc", "_out", "_cn", "_cy"
    )
    joined = per_session.join(medians, K, "left")
    return joined.groupBy("season", "Driver").agg(
        F.count_distinct("event_name").alias("races"),
        F.sum("_laps").alias("laps"),
        F.sum("_sc").alias("sc_laps"),
        F.sum("_out").alias("outlier_laps"),
        F.try_divide(
            F.sum(F.when(F.col("_cn") > 0, F.col("_cy") / F.col("_med"))),
            F.sum("_cn").cast("double"),
        ).alias("rel_pace"),
    )


DRIVER_SEASON_SUMMARY_SQL = enriched_query(
    """
, m AS (SELECT season, event_name, session_type, median(LapTime) AS med FROM e
        WHERE NOT is_outlier AND NOT is_safety_car GROUP BY ALL),
r AS (SELECT e.season, e.Driver, avg(e.LapTime / m.med) AS rel_pace FROM e JOIN m USING (season, event_name, session_type)
      WHERE NOT e.is_outlier AND NOT e.is_safety_car AND e.Driver IS NOT NULL GROUP BY ALL),
c AS (SELECT season, Driver, count(DISTINCT event_name) AS races, count(*) AS laps,
        count(*) FILTER (WHERE is_safety_car) AS sc_laps, count(*) FILTER (WHERE is_outlier) AS outlier_laps
      FROM e WHERE Driver IS NOT NULL GROUP BY ALL)
SELECT c.season, c.Driver, c.races, c.laps, c.sc_laps, c.outlier_laps, r.rel_pace
FROM c LEFT JOIN r USING (season, Driver)
"""
)


def compound_stint_lengths(enriched: DataFrame) -> DataFrame:
    """Per track and compound: stints, mean and longest stint length.

    A stint's compound is its most used one, ties to the first name.
    """
    stint_key = [*K, "Driver", "Stint"]
    per_compound = (
        enriched.where(F.col("Driver").isNotNull() & F.col("Stint").isNotNull())
        .groupBy(*stint_key, "track_id", "compound_normalized")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("stint_lap").alias("_len"))
    )
    stints = per_compound.groupBy(*stint_key, "track_id").agg(
        F.max("_len").alias("length"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("compound_normalized").alias("c"))).alias("_pick"),
    )
    return (
        stints.select("track_id", F.col("_pick.c").alias("compound_normalized"), "length")
        .groupBy("track_id", "compound_normalized")
        .agg(
            F.count(F.lit(1)).alias("stints"),
            F.avg("length").alias("mean_length"),
            F.max("length").alias("max_length"),
        )
    )


COMPOUND_STINT_LENGTHS_SQL = enriched_query(
    """
, pc AS (SELECT season, event_name, session_type, Driver, Stint, compound_normalized, any_value(track_id) AS track_id,
           count(*) AS n, max(stint_lap) AS len
         FROM e WHERE Driver IS NOT NULL AND Stint IS NOT NULL GROUP BY ALL),
st AS (SELECT season, event_name, session_type, Driver, Stint, track_id,
         max(len) OVER k AS length,
         compound_normalized, row_number() OVER (k ORDER BY n DESC, compound_normalized) AS pos
       FROM pc WINDOW k AS (PARTITION BY season, event_name, session_type, Driver, Stint)
       QUALIFY pos = 1)
SELECT track_id, compound_normalized, count(*) AS stints, avg(length) AS mean_length, max(length) AS max_length
FROM st GROUP BY ALL
"""
)


LAP_TIME_BUCKET_S = 0.001


def qualifying_order(laps: DataFrame, bucket_s: float = LAP_TIME_BUCKET_S) -> DataFrame:
    """Qualifying classification per weekend from valid, undeleted laps of session Q."""
    secs = ns_to_seconds("LapTime")
    q = laps.where(
        (F.col("session_type") == F.lit("Q"))
        & F.col("Driver").isNotNull()
        & ~F.coalesce(F.col("Deleted"), F.lit(False))
        & (secs > F.lit(lookups.MIN_LAP_SECONDS))
        & (secs < F.lit(lookups.MAX_LAP_SECONDS))
    )
    best = q.groupBy("season", "event_name", "Driver").agg(
        F.min(secs).alias("best_lap"), F.count_distinct("lap_seq").alias("laps")
    )
    return with_places(best, ["season", "event_name"], "best_lap", bucket_s).select(
        "season",
        "event_name",
        "Driver",
        "best_lap",
        "laps",
        F.col("_place").cast("int").alias("place"),
        (F.col("best_lap") - F.col("_first")).alias("gap"),
    )


QUALIFYING_ORDER_SQL = """
WITH b AS (
    SELECT season, event_name, Driver, min(LapTime / 1e9) AS best_lap, count(DISTINCT lap_seq) AS laps
    FROM lap_timing
    WHERE session_type = 'Q' AND Driver IS NOT NULL AND Deleted IS NOT TRUE
      AND LapTime / 1e9 > 30 AND LapTime / 1e9 < 300
    GROUP BY ALL)
SELECT season, event_name, Driver, best_lap, laps,
    CAST(rank() OVER (PARTITION BY season, event_name ORDER BY best_lap) AS INTEGER) AS place,
    best_lap - min(best_lap) OVER (PARTITION BY season, event_name) AS gap
FROM b
"""


def _enriched(f, lap_columns=()):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return f(enriched_from_folder(spark, folder, lap_columns=lap_columns))

    run.__name__ = f"run_{f.__name__}"
    run.__doc__ = f"{f.__doc__}\n\nComputed from the enriched race laps of a landing folder."
    return run


run_driver_session_pace = _enriched(driver_session_pace)
run_stint_summary = _enriched(stint_summary)
run_tyre_degradation_curve = _enriched(tyre_degradation_curve)
run_fastest_lap_per_session = _enriched(fastest_lap_per_session)
run_top_laps_per_track = _enriched(top_laps_per_track)
run_theoretical_best_lap = _enriched(
    theoretical_best_lap, lap_columns=("Sector1Time", "Sector2Time", "Sector3Time")
)
run_rain_pace_split = _enriched(rain_pace_split)
run_driver_consistency = _enriched(driver_consistency)
run_team_pace_gap = _enriched(team_pace_gap, lap_columns=("Team",))
run_track_pace_by_season = _enriched(track_pace_by_season)
run_safety_car_lap_counts = _enriched(safety_car_lap_counts)
run_driver_season_summary = _enriched(driver_season_summary)
run_compound_stint_lengths = _enriched(compound_stint_lengths)


def _selected_race_laps(spark: SparkSession, folder: str) -> DataFrame:
    laps = read_laps(spark, table_path(folder, "lap_timing"))
    schedule = read_schedule(spark, table_path(folder, "event_schedule"))
    return scheduled_laps(laps, schedule)


def run_pit_stop_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Pit stops of selected race sessions, detected as stint changes."""
    return pit_stops(_selected_race_laps(spark, folder))


def run_gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps to the lap leader in selected race sessions."""
    return gap_to_leader(_selected_race_laps(spark, folder))


def run_session_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weather summary of every session with samples."""
    from lapforge.sources import read_weather

    return session_weather_summary(read_weather(spark, table_path(folder, "session_weather")))


def run_qualifying_order(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying classification of every weekend with session Q laps."""
    return qualifying_order(read_laps(spark, table_path(folder, "lap_timing")))
