"""Restoring values that the timing feed lost, where the archive itself settles them.

A missing driver follows from the car's other records of the weekend, a missing lap
number or stint from the records around it, and a missing lap time from the clocks at
the lap's start and end. A value that could be either of two stays missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.plans.sql import scanned_query
from lapforge.schemas import SESSION_KEY
from lapforge.sources import read_laps, table_path

CAR = ["season", "event_name", "DriverNumber", "Team"]
RESTORABLE = ("Driver", "LapNumber", "LapTime", "Stint")
_READ = ["lap_seq", *SESSION_KEY, "Driver", "DriverNumber", "Team", "LapNumber", "Stint", "LapTime", "Time", "LapStartTime"]


def with_drivers(laps: DataFrame) -> DataFrame:
    """``laps`` with the driver of each car filled in where the weekend knows just one.

    Only the records without a driver are joined; the others are not shuffled for it.
    """
    known, unknown = laps.where("Driver IS NOT NULL"), laps.where("Driver IS NULL")
    codes = (
        known.groupBy(*CAR)
        .agg(F.min("Driver").alias("_code"), F.max("Driver").alias("_other"))
        .where("_code = _other")
        .drop("_other")
    )
    found = unknown.join(codes, CAR, "left").withColumn("Driver", F.col("_code")).select(*laps.columns)
    return known.unionByName(found)


def with_numbers(laps: DataFrame) -> DataFrame:
    """``laps`` with lap numbers and stints filled in from the records before and after.

    Lap numbers are counted up where exactly as many are missing as records lack one.
    Records without a driver have no neighbours and stay as they are.
    """
    driven = laps.where("Driver IS NOT NULL")
    sequence = Window.partitionBy(*SESSION_KEY, "Driver")
    order = ["lap_seq", "LapNumber", "Stint", "LapTime", "Time", "LapStartTime"]
    earlier = sequence.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # The next known value is the last one of the reversed order, which needs one pass.
    later = sequence.orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    numbered = F.when(F.col("LapNumber").isNotNull(), F.struct("LapNumber", "_at"))
    around = (
        driven.withColumn("_at", F.row_number().over(sequence.orderBy(*order)))
        .withColumns(
            {
                "_p": F.last(numbered, ignorenulls=True).over(earlier),
                "_stint_before": F.last("Stint", ignorenulls=True).over(earlier),
            }
        )
        .withColumns(
            {
                "_q": F.last(numbered, ignorenulls=True).over(later),
                "_stint_after": F.last("Stint", ignorenulls=True).over(later),
            }
        )
    )
    fits = F.expr("_q.LapNumber - _p.LapNumber = _q._at - _p._at")
    counted = F.when(fits, F.expr("_p.LapNumber + (_at - _p._at)"))
    filled = around.withColumns(
        {
            "LapNumber": F.coalesce("LapNumber", counted),
            "Stint": F.coalesce("Stint", F.when(F.expr("_stint_before = _stint_after"), F.col("_stint_before"))),
        }
    )
    return filled.select(*laps.columns).unionByName(laps.where("Driver IS NULL"))


def repair_laps(laps: DataFrame) -> DataFrame:
    """The lap records that get a value back, with all their values and the names of the restored ones.

    Copies of a record count once. Repairing the repaired records restores nothing more.
    """
    records = laps.select(*_READ).distinct()
    missing = F.struct(*[F.col(c).isNull().alias(c) for c in RESTORABLE])
    filled = with_numbers(with_drivers(records.withColumn("_missing", missing)))
    clocked = F.col("Time") - F.col("LapStartTime")
    filled = filled.withColumn("LapTime", F.coalesce("LapTime", F.when(clocked > 0, clocked)))
    restored = F.array_compact(
        F.array(*[F.when(F.col(f"_missing.{c}") & F.col(c).isNotNull(), F.lit(c)) for c in RESTORABLE])
    )
    return (
        filled.withColumn("restored", restored)
        .where(F.size("restored") > 0)
        .select("lap_seq", *SESSION_KEY, "Driver", "LapNumber", "Stint", "LapTime", "restored")
    )


LAP_RECORD_REPAIR_SQL = scanned_query(
    """
, d AS (SELECT DISTINCT lap_seq, season, event_name, session_type, Driver, DriverNumber, Team, LapNumber, Stint,
            LapTime, Time, LapStartTime FROM l),
c AS (SELECT season, event_name, DriverNumber, Team, min(Driver) AS code FROM d
      GROUP BY ALL HAVING count(DISTINCT Driver) = 1),
f AS (SELECT d.* EXCLUDE (Driver), d.Driver AS sent, coalesce(d.Driver, c.code) AS Driver
      FROM d LEFT JOIN c USING (season, event_name, DriverNumber, Team)),
n AS (SELECT *, row_number() OVER (PARTITION BY season, event_name, session_type, Driver ORDER BY lap_seq) AS nth FROM f),
k AS (
    SELECT *, last_value(CASE WHEN LapNumber IS NOT NULL THEN nth END IGNORE NULLS) OVER b AS pa,
        last_value(LapNumber IGNORE NULLS) OVER b AS pn, last_value(Stint IGNORE NULLS) OVER b AS ps,
        first_value(CASE WHEN LapNumber IS NOT NULL THEN nth END IGNORE NULLS) OVER a AS qa,
        first_value(LapNumber IGNORE NULLS) OVER a AS qn, first_value(Stint IGNORE NULLS) OVER a AS qs
    FROM n WINDOW
        b AS (PARTITION BY season, event_name, session_type, Driver ORDER BY lap_seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        a AS (PARTITION BY season, event_name, session_type, Driver ORDER BY lap_seq
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
r AS (
    SELECT *, CASE WHEN Driver IS NOT NULL AND LapNumber IS NULL AND qn - pn = qa - pa THEN pn + nth - pa END AS new_lap,
        CASE WHEN Driver IS NOT NULL AND Stint IS NULL AND ps = qs THEN ps END AS new_stint,
        CASE WHEN LapTime IS NULL AND Time > LapStartTime THEN Time - LapStartTime END AS new_time
    FROM k)
SELECT lap_seq, season, event_name, session_type, Driver, coalesce(LapNumber, new_lap) AS LapNumber,
    coalesce(Stint, new_stint) AS Stint, coalesce(LapTime, new_time) AS LapTime,
    list_filter([CASE WHEN sent IS NULL AND Driver IS NOT NULL THEN 'Driver' END,
        CASE WHEN new_lap IS NOT NULL THEN 'LapNumber' END, CASE WHEN new_time IS NOT NULL THEN 'LapTime' END,
        CASE WHEN new_stint IS NOT NULL THEN 'Stint' END], lambda x: x IS NOT NULL) AS restored
FROM r WHERE len(restored) > 0
"""
)


def run_lap_record_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Lap records of a landing folder that get a lost value back."""
    return repair_laps(read_laps(spark, table_path(folder, "lap_timing")))
