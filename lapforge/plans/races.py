"""What happened in each race: result, safety-car periods, undercuts, passes and the cost of stops.

All of them read the race laps of conventional weekends before the lap-time filter,
without sessions that hold a malformed record. Laps are first reduced to one row per
driver, per lap number, or per driver and lap; races, drivers and laps are ordered
only in these small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.functions import compound_normalized, ns_to_seconds, plausible_lap, track_id
from lapforge.operators.circuits import attach_circuits
from lapforge.operators.filters import scheduled_laps
from lapforge.plans.analytics import (
    DRIVER_SESSION_PACE_SQL,
    GAP_TO_LEADER_SQL,
    PIT_STOP_LAPS_SQL,
    driver_session_pace,
    lap_clocks,
    pit_stops,
)
from lapforge.plans.enrich import enriched_from_folder, flag_records, invalid_sessions
from lapforge.operators import windows
from lapforge.operators.copies import COPIES, COPY_INDEX, expand_copies
from lapforge.plans.quality import SESSION_STATUS_SQL
from lapforge.plans.sql import CIRCUIT_ENRICH_SQL, SCANNED_LAPS_SQL, scheduled_query
from lapforge.schemas import SESSION_KEY
from lapforge.session import materialize
from lapforge.sources import read_laps, read_schedule, table_path

RACE = ["season", "event_name"]
# An undercut counts when the car ahead stops within this many laps.
UNDERCUT_LAPS = 5
SAFETY_CAR, VIRTUAL = "4", "6"


def valid_race_laps(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Race laps of conventional weekends, less the sessions with a malformed record."""
    selected = scheduled_laps(laps, schedule)
    return selected.join(invalid_sessions(selected), list(SESSION_KEY), "left_anti").select(*laps.columns)


def race_classification(selected: DataFrame) -> DataFrame:
    """Finishing order of each race with gaps and the tyres each driver used.

    Drivers are ordered by laps completed, then by the clock at the end of the last.
    """
    timed = selected.where("Driver IS NOT NULL AND LapNumber IS NOT NULL AND Time IS NOT NULL").select(
        *RACE, "Driver", F.col("LapNumber").cast("int").alias("lap"), "Time", "lap_seq", "Compound"
    )
    finished = timed.groupBy(*RACE, "Driver").agg(
        F.max(F.struct("lap", -F.col("Time"))).alias("last"),
        F.max_by(compound_normalized("Compound"), F.struct("lap", "lap_seq")).alias("last_tyre"),
    )
    stops = (
        pit_stops(selected)
        .where("lap IS NOT NULL")
        .groupBy(*RACE, "Driver")
        .agg(F.array_sort(F.collect_list(F.struct("stop", "compound_before", "compound_after"))).alias("tyres"))
    )
    used = F.array_join(
        F.concat(F.array(F.col("tyres")[0]["compound_before"]), F.transform("tyres", lambda s: s["compound_after"])), "-"
    )
    order = Window.partitionBy(*RACE).orderBy(F.desc("laps"), "finish_time")
    ranked = finished.join(stops, [*RACE, "Driver"], "left").select(
        *RACE,
        "Driver",
        F.col("last.lap").alias("laps"),
        ns_to_seconds(-F.col("last.col2")).alias("finish_time"),
        F.coalesce(F.size("tyres"), F.lit(0)).alias("stops"),
        F.when(F.col("tyres").isNull(), F.col("last_tyre")).otherwise(used).alias("strategy"),
    )
    down = F.max("laps").over(Window.partitionBy(*RACE)) - F.col("laps")
    return ranked.select(
        *RACE,
        "Driver",
        F.rank().over(order).alias("place"),
        "laps",
        "finish_time",
        down.alias("laps_down"),
        F.when(down == 0, F.col("finish_time") - F.first("finish_time").over(order)).alias("gap"),
        F.when(F.col("stops") < 0, 0).otherwise(F.col("stops")).alias("stops"),
        "strategy",
    )


_VALID = f"""
bad AS (SELECT season, event_name FROM ({SESSION_STATUS_SQL}) WHERE status = 'invalid'),
p AS (SELECT * FROM ({PIT_STOP_LAPS_SQL}) WHERE lap IS NOT NULL AND (season, event_name) NOT IN (SELECT (season, event_name) FROM bad))
"""

RACE_CLASSIFICATION_SQL = f"""
WITH {_VALID},
s AS (
    SELECT DISTINCT season, event_name, Driver, CAST(LapNumber AS INTEGER) AS lap, Time, lap_seq,
        CASE WHEN Compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') THEN lower(Compound)
            ELSE 'unknown' END AS tyre
    FROM ({SCANNED_LAPS_SQL})
    WHERE session_type = 'R' AND Driver IS NOT NULL AND LapNumber IS NOT NULL AND Time IS NOT NULL
      AND (season, event_name) IN (SELECT (season, EventName) FROM event_schedule WHERE EventFormat = 'conventional')
      AND (season, event_name) NOT IN (SELECT (season, event_name) FROM bad)),
d AS (
    SELECT season, event_name, Driver, max(lap) AS laps, min(Time) FILTER (WHERE lap = top) / 1e9 AS finish_time,
        arg_max(tyre, (lap, lap_seq)) AS last_tyre
    FROM (SELECT *, max(lap) OVER (PARTITION BY season, event_name, Driver) AS top FROM s) GROUP BY ALL),
t AS (
    SELECT season, event_name, Driver, count(*) AS stops,
        arg_min(compound_before, stop) || '-' || string_agg(compound_after, '-' ORDER BY stop) AS used
    FROM p GROUP BY ALL)
SELECT season, event_name, Driver, CAST(rank() OVER (w ORDER BY laps DESC, finish_time) AS INTEGER) AS place, laps,
    finish_time, max(laps) OVER w - laps AS laps_down,
    CASE WHEN laps = max(laps) OVER w THEN finish_time - first_value(finish_time) OVER (w ORDER BY laps DESC, finish_time) END AS gap,
    CAST(coalesce(stops, 0) AS INTEGER) AS stops, coalesce(used, last_tyre) AS strategy
FROM d LEFT JOIN t USING (season, event_name, Driver)
WINDOW w AS (PARTITION BY season, event_name)
"""


def safety_car_periods(selected: DataFrame) -> DataFrame:
    """Unbroken stretches of laps under a real or virtual safety car, told by track status.

    ``flagged`` counts those of their laps that the lap-time flag also finds.
    """
    columns = ["lap_seq", *SESSION_KEY, "Driver", "LapNumber", "Stint", "LapTime", "TrackStatus"]
    rows = expand_copies(flag_records(selected.where("LapNumber IS NOT NULL OR Driver IS NOT NULL").select(*columns)))
    status = F.coalesce("TrackStatus", F.lit(""))
    laps = (
        rows.where("LapNumber IS NOT NULL")
        .groupBy(*RACE, F.col("LapNumber").alias("lap"))
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.count_if(windows.safety_car_flag(windows.VALUE, COPIES, COPY_INDEX)).alias("flagged"),
            F.bool_or(status.contains(SAFETY_CAR)).alias("real"),
            F.bool_or(status.contains(VIRTUAL)).alias("virtual"),
        )
        .where("real OR virtual")
    )
    stops = pit_stops(selected).where("lap IS NOT NULL").groupBy(*RACE, "lap").agg(F.count(F.lit(1)).alias("stops"))
    in_race = Window.partitionBy(*RACE)
    # Lap numbers without a gap stay at one distance from their rank.
    joined = laps.join(stops, [*RACE, "lap"], "left").withColumn(
        "run", F.col("lap") - F.row_number().over(in_race.orderBy("lap"))
    )
    periods = joined.groupBy(*RACE, "run").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        (~F.bool_or("real")).alias("virtual_only"),
        F.sum("laps").alias("laps"),
        F.sum("flagged").alias("flagged"),
        F.coalesce(F.sum("stops"), F.lit(0).cast("long")).alias("stops"),
    )
    number = F.row_number().over(in_race.orderBy("first_lap"))
    return periods.select(
        *RACE, number.alias("period"), "first_lap", "last_lap", "virtual_only", "laps", "flagged", "stops"
    )


SAFETY_CAR_PERIODS_SQL = scheduled_query(
    f"""
, p AS (SELECT season, event_name, lap, count(*) AS stops FROM ({PIT_STOP_LAPS_SQL}) WHERE lap IS NOT NULL GROUP BY ALL),
n AS (
    SELECT season, event_name, CAST(LapNumber AS INTEGER) AS lap, count(*) AS laps,
        count(*) FILTER (WHERE Driver IS NOT NULL AND fcnt = 5 AND lt > fmed * CAST(1.2 AS DOUBLE)) AS flagged,
        bool_or(coalesce(TrackStatus LIKE '%4%', false)) AS sc, bool_or(coalesce(TrackStatus LIKE '%6%', false)) AS vsc
    FROM s WHERE LapNumber IS NOT NULL GROUP BY ALL),
r AS (
    SELECT *, lap - row_number() OVER (PARTITION BY season, event_name ORDER BY lap) AS run
    FROM n LEFT JOIN p USING (season, event_name, lap) WHERE sc OR vsc)
SELECT season, event_name,
    CAST(row_number() OVER (PARTITION BY season, event_name ORDER BY min(lap)) AS INTEGER) AS period,
    min(lap) AS first_lap, max(lap) AS last_lap, NOT bool_or(sc) AS virtual_only, CAST(sum(laps) AS BIGINT) AS laps,
    CAST(sum(flagged) AS BIGINT) AS flagged, CAST(coalesce(sum(stops), 0) AS BIGINT) AS stops
FROM r GROUP BY season, event_name, run
"""
)


def undercut_outcomes(selected: DataFrame, within: int = UNDERCUT_LAPS) -> DataFrame:
    """Whether a driver who stopped shortly before the car ahead gained the place by it.

    The rival is the next car ahead two laps before the stop, the last lap that the
    stop does not touch; the outcome is read when the rival has stopped too.
    """
    clocks = materialize(lap_clocks(selected).select(*RACE, "Driver", "LapNumber", "_t"))
    stops = materialize(pit_stops(selected).where("lap IS NOT NULL").select(*RACE, "Driver", "lap").distinct())
    # Drivers who end a lap at the same time have the same car ahead.
    times = clocks.groupBy(*RACE, "LapNumber", "_t").agg(F.min("Driver").alias("_first"))
    by_time = Window.partitionBy(*RACE, "LapNumber").orderBy("_t")
    ahead = times.select(
        *RACE, "LapNumber", "_t", F.lag("_first").over(by_time).alias("rival"), F.lag("_t").over(by_time).alias("_rival_t")
    ).where("rival IS NOT NULL")
    chased = (
        stops.withColumn("LapNumber", F.col("lap") - 2)
        .join(clocks, [*RACE, "Driver", "LapNumber"])
        .join(ahead, [*RACE, "LapNumber", "_t"])
        .select(*RACE, "Driver", "lap", "rival", (ns_to_seconds("_t") - ns_to_seconds("_rival_t")).alias("gap_before"))
    )
    answers = stops.select(*RACE, F.col("Driver").alias("rival"), F.col("lap").alias("_next"))
    answered = (
        chased.join(answers, [*RACE, "rival"])
        .where(F.col("_next") >= F.col("lap") - 1)
        .groupBy(*RACE, "Driver", "lap", "rival", "gap_before")
        .agg(F.min("_next").alias("rival_lap"))
        .where((F.col("rival_lap") > F.col("lap")) & (F.col("rival_lap") <= F.col("lap") + within))
    )
    then = clocks.withColumnRenamed("LapNumber", "rival_lap")
    theirs = then.select(*RACE, "rival_lap", F.col("Driver").alias("rival"), F.col("_t").alias("_rival_t"))
    gap = ns_to_seconds("_t") - ns_to_seconds("_rival_t")
    return (
        answered.join(then, [*RACE, "Driver", "rival_lap"])
        .join(theirs, [*RACE, "rival", "rival_lap"])
        .select(
            *RACE, "Driver", "lap", "rival", "rival_lap", "gap_before", gap.alias("gap_after"), (gap < 0).alias("gained")
        )
    )


UNDERCUT_OUTCOMES_SQL = f"""
WITH {_VALID},
g AS (SELECT * FROM ({GAP_TO_LEADER_SQL}) WHERE (season, event_name) NOT IN (SELECT (season, event_name) FROM bad)),
a AS (
    SELECT DISTINCT p.season, p.event_name, p.Driver, p.lap, me.Time AS t,
        (SELECT arg_min(o.Driver, (-o.Time, o.Driver)) FROM g o WHERE o.season = p.season AND o.event_name = p.event_name
         AND o.LapNumber = p.lap - 2 AND o.Time < me.Time) AS rival
    FROM p JOIN g me ON me.season = p.season AND me.event_name = p.event_name AND me.Driver = p.Driver
        AND me.LapNumber = p.lap - 2),
b AS (
    SELECT a.*, (SELECT min(q.lap) FROM p q WHERE q.season = a.season AND q.event_name = a.event_name
                 AND q.Driver = a.rival AND q.lap >= a.lap - 1) AS rival_lap
    FROM a WHERE rival IS NOT NULL)
SELECT b.season, b.event_name, b.Driver, b.lap, b.rival, b.rival_lap, b.t - r0.Time AS gap_before,
    m1.Time - r1.Time AS gap_after, m1.Time - r1.Time < 0 AS gained
FROM b
JOIN g r0 ON r0.season = b.season AND r0.event_name = b.event_name AND r0.Driver = b.rival AND r0.LapNumber = b.lap - 2
JOIN g r1 ON r1.season = b.season AND r1.event_name = b.event_name AND r1.Driver = b.rival AND r1.LapNumber = b.rival_lap
JOIN g m1 ON m1.season = b.season AND m1.event_name = b.event_name AND m1.Driver = b.Driver AND m1.LapNumber = b.rival_lap
WHERE b.rival_lap > b.lap AND b.rival_lap <= b.lap + 5
"""


def on_track_passes(selected: DataFrame) -> DataFrame:
    """Places that each driver of a race won and lost on the track, on laps without a pit visit.

    A pass on a lap is a pair of cars whose order differs between its start and its end.
    Pairs are counted, not listed: cars are numbered by their order at the start, and at
    each binary digit of that number those of one half count who of the other half of
    their block got past them.
    """
    visit = F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()
    known = selected.where("Driver IS NOT NULL AND LapNumber IS NOT NULL")
    clocks = (
        known.groupBy(*RACE, "Driver", F.col("LapNumber").cast("int").alias("lap"))
        .agg(F.min("Time").alias("end"), F.bool_or(visit).alias("pit"))
        .where("end IS NOT NULL")
    )
    by_lap = Window.partitionBy(*RACE, "Driver").orderBy("lap")
    follows = (F.lag("lap").over(by_lap) == F.col("lap") - 1) & ~F.col("pit")
    clocks = materialize(clocks.withColumn("start", F.when(follows, F.lag("end").over(by_lap))))
    on_lap = Window.partitionBy(*RACE, "lap")
    # Cars that start a lap together are numbered as they end it, so they do not pass each other.
    numbered = clocks.where("start IS NOT NULL").withColumns(
        {"number": F.row_number().over(on_lap.orderBy("start", "end")) - 1, "cars": F.count(F.lit(1)).over(on_lap)}
    )
    halves = numbered.withColumn("digit", F.explode(F.expr("sequence(0, int(log2(cars)))"))).withColumns(
        {"block": F.expr("shiftright(number, digit + 1)"), "behind": F.expr("shiftright(number, digit) % 2 = 1")}
    )
    block = Window.partitionBy(*RACE, "lap", "digit", "block")
    slower = block.orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, -1)
    faster = block.orderBy("end").rangeBetween(Window.unboundedPreceding, -1)
    passes = (
        halves.withColumn("made", F.when(F.col("behind"), F.count_if(~F.col("behind")).over(slower)))
        .withColumn("lost", F.when(~F.col("behind"), F.count_if("behind").over(faster)))
        .groupBy(*RACE, "Driver")
        .agg(F.count_if(F.col("digit") == 0).alias("laps"), F.sum("made").alias("made"), F.sum("lost").alias("lost"))
    )
    drivers = clocks.select(*RACE, "Driver").distinct()
    none = F.lit(0).cast("long")
    return drivers.join(passes, [*RACE, "Driver"], "left").select(
        *RACE, "Driver", *[F.coalesce(c, none).alias(c) for c in ("laps", "made", "lost")]
    )


ON_TRACK_PASSES_SQL = f"""
WITH {_VALID},
g AS (SELECT * FROM ({GAP_TO_LEADER_SQL}) WHERE (season, event_name) NOT IN (SELECT (season, event_name) FROM bad)),
v AS (SELECT DISTINCT season, event_name, Driver, LapNumber FROM lap_timing
      WHERE session_type = 'R' AND (PitInTime IS NOT NULL OR PitOutTime IS NOT NULL)),
c AS (
    SELECT n.season, n.event_name, n.Driver, n.LapNumber, m.Time AS t0, n.Time AS t1
    FROM g n JOIN g m ON m.season = n.season AND m.event_name = n.event_name AND m.Driver = n.Driver
        AND m.LapNumber = n.LapNumber - 1
    WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.season = n.season AND v.event_name = n.event_name
                      AND v.Driver = n.Driver AND v.LapNumber = n.LapNumber)),
x AS (
    SELECT a.season, a.event_name, a.Driver AS winner, b.Driver AS loser
    FROM c a JOIN c b ON a.season = b.season AND a.event_name = b.event_name AND a.LapNumber = b.LapNumber
        AND a.t0 > b.t0 AND a.t1 < b.t1),
w AS (SELECT season, event_name, winner AS Driver, count(*) AS made FROM x GROUP BY ALL),
o AS (SELECT season, event_name, loser AS Driver, count(*) AS lost FROM x GROUP BY ALL),
k AS (SELECT season, event_name, Driver, count(*) AS laps FROM c GROUP BY ALL)
SELECT season, event_name, Driver, coalesce(laps, 0) AS laps, coalesce(made, 0) AS made, coalesce(lost, 0) AS lost
FROM (SELECT DISTINCT season, event_name, Driver FROM g) LEFT JOIN k USING (season, event_name, Driver)
LEFT JOIN w USING (season, event_name, Driver) LEFT JOIN o USING (season, event_name, Driver)
"""


def pit_loss_measured(selected: DataFrame, enriched: DataFrame) -> DataFrame:
    """Median time that a stop cost at each track, beside the listed pit-lane loss.

    A stop costs what its in-lap and out-lap took beyond two median laps of the driver;
    stops under a safety car or red flag and laps of implausible length are left out.
    """
    seconds = ns_to_seconds("LapTime")
    undisturbed = ~F.coalesce(F.col("TrackStatus").rlike("[456]"), F.lit(False))
    usable = selected.where(F.col("Driver").isNotNull() & plausible_lap(seconds) & undisturbed)
    lap = F.col("LapNumber").cast("int")
    arriving = usable.where("PitInTime IS NOT NULL").select(*RACE, "Driver", "lap_seq", lap.alias("lap"), seconds.alias("_in"))
    leaving = usable.where("PitOutTime IS NOT NULL").select(
        *RACE, "Driver", F.col("lap_seq").alias("_out_seq"), (lap - 1).alias("lap"), seconds.alias("_out")
    )
    stops = arriving.distinct().join(leaving.distinct(), [*RACE, "Driver", "lap"])
    pace = driver_session_pace(enriched).where("median_lap IS NOT NULL").select(*RACE, "Driver", "median_lap")
    losses = (
        stops.join(pace, [*RACE, "Driver"])
        .groupBy(track_id("event_name").alias("track_id"))
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.percentile(F.col("_in") + F.col("_out") - 2 * F.col("median_lap"), F.lit(0.5)).alias("median_loss"),
        )
    )
    return attach_circuits(losses).select("track_id", "stops", "median_loss", F.col("pit_loss_time").alias("listed_loss"))


PIT_LOSS_MEASURED_SQL = f"""
WITH {_VALID},
m AS ({DRIVER_SESSION_PACE_SQL}),
c AS ({CIRCUIT_ENRICH_SQL}),
s AS (
    SELECT DISTINCT lap_seq, season, event_name, Driver, LapNumber, LapTime / 1e9 AS t, PitInTime, PitOutTime
    FROM ({SCANNED_LAPS_SQL})
    WHERE session_type = 'R' AND LapTime > 30000000000 AND LapTime < 300000000000
      AND NOT regexp_matches(coalesce(TrackStatus, ''), '[456]')
      AND (season, event_name) IN (SELECT (season, EventName) FROM event_schedule WHERE EventFormat = 'conventional')
      AND (season, event_name) NOT IN (SELECT (season, event_name) FROM bad))
SELECT c.track_id, count(*) AS stops, median(i.t + o.t - 2 * m.median_lap) AS median_loss, any_value(c.pit_loss_time) AS listed_loss
FROM s i JOIN s o ON i.season = o.season AND i.event_name = o.event_name AND i.Driver = o.Driver AND o.LapNumber = i.LapNumber + 1
JOIN m ON m.season = i.season AND m.event_name = i.event_name AND m.Driver = i.Driver
JOIN c ON c.season = i.season AND c.event_name = i.event_name
WHERE i.PitInTime IS NOT NULL AND o.PitOutTime IS NOT NULL AND m.median_lap IS NOT NULL
GROUP BY c.track_id
"""


def race_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Race laps of a landing folder that the race queries read."""
    laps = read_laps(spark, table_path(folder, "lap_timing"))
    return valid_race_laps(laps, read_schedule(spark, table_path(folder, "event_schedule")))


def run_race_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Result of every race of a landing folder."""
    return race_classification(race_laps(spark, folder))


def run_safety_car_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Safety-car periods of every race of a landing folder."""
    return safety_car_periods(race_laps(spark, folder))


def run_undercut_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every undercut of a landing folder's races."""
    return undercut_outcomes(race_laps(spark, folder))


def run_on_track_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Passes on the track by and on every driver of a landing folder's races."""
    return on_track_passes(race_laps(spark, folder))


def run_pit_loss_measured(spark: SparkSession, folder: str) -> DataFrame:
    """Measured cost of a pit stop at every track of a landing folder."""
    return pit_loss_measured(race_laps(spark, folder), enriched_from_folder(spark, folder, lap_columns=()))
