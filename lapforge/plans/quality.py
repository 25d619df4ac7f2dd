"""Data-quality checks on the landed tables and on what the enrichment keeps.

Each check reduces the big lap table with a partial aggregation to one row per
session (or per record id, driver, name) before anything is joined, so joins
only ever meet small per-session tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapforge import lookups
from lapforge.functions import nan_to_null, ns_to_seconds, plausible_lap, track_id
from lapforge.operators.filters import selected_weekends
from lapforge.plans.enrich import enrich_laps, enriched_from_folder, invalid_sessions, malformed_lap
from lapforge.plans.sql import enriched_query, scanned_query
from lapforge.schemas import SESSION_KEY, WEATHER_MEASURES
from lapforge.session import scratch_path
from lapforge.sources import read_inputs, read_laps, read_schedule, read_weather, table_path

K = list(SESSION_KEY)


def _weekend_marks(schedule: DataFrame) -> DataFrame:
    return selected_weekends(schedule).withColumn("_conventional", F.lit(True))


def dropped_laps(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every lap row the enrichment leaves out, with the first reason that applies.

    Reasons in order: not_conventional (weekend not a conventional calendar
    entry), not_race (session type is not R), lap_time (missing or outside the
    plausible window), invalid_session (the session holds a malformed record
    and is dropped whole). Counts per reason plus enriched rows equal all rows.
    """
    marked = laps.join(_weekend_marks(schedule), ["season", "event_name"], "left")
    bad = invalid_sessions(laps.where(F.col("session_type") == F.lit(lookups.RACE_SESSION)))
    marked = marked.join(bad.withColumn("_invalid", F.lit(True)), K, "left")
    reason = (
        F.when(F.col("_conventional").isNull(), "not_conventional")
        .when(F.col("session_type") != F.lit(lookups.RACE_SESSION), "not_race")
        .when(~plausible_lap(ns_to_seconds("LapTime")), "lap_time")
        .when(F.col("_invalid"), "invalid_session")
    )
    return marked.select(
        "lap_seq", *K, "Driver", "LapNumber", "LapTime", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


DROPPED_LAPS_REPORT_SQL = scanned_query(
    """
SELECT lap_seq, season, event_name, session_type, Driver, LapNumber, LapTime,
    CASE WHEN (season, event_name) NOT IN (SELECT (season, EventName) FROM event_schedule
                                           WHERE EventFormat = 'conventional') THEN 'not_conventional'
         WHEN session_type <> 'R' THEN 'not_race'
         WHEN LapTime IS NULL OR NOT (LapTime / 1e9 > 30 AND LapTime / 1e9 < 300) THEN 'lap_time' END AS reason
FROM l WHERE reason IS NOT NULL
"""
)


def duplicate_records(raw_laps: DataFrame) -> DataFrame:
    """Record ids landed more than once: copies, whether all copies are identical
    (NULL equals NULL, NaN equals NaN), and key fields from the earliest arrival.

    ``raw_laps`` should keep NaN as landed so that NaN and NULL stay distinct.
    Copies first collapse in a map-side hash aggregation; the per-record
    reduction then sees one row per distinct variant.
    """
    variants = raw_laps.groupBy(*raw_laps.columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.struct(
        F.col("ingested_at"),
        *[F.col(c) for c in ("season", "event_name", "session_type", "Driver", "LapNumber")],
    )
    per_id = variants.groupBy("lap_seq").agg(
        F.sum("_n").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        F.min(first).alias("_first"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "lap_seq",
        "copies",
        "identical",
        *[F.col(f"_first.{c}").alias(c) for c in ("season", "event_name", "session_type", "Driver")],
        nan_to_null(F.col("_first.LapNumber")).alias("LapNumber"),
    )


def orphan_sessions(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Sessions with laps whose weekend is absent from the calendar in any format."""
    listed = schedule.select("season", F.col("EventName").alias("event_name")).distinct()
    per_session = laps.groupBy(*K).agg(
        F.count(F.lit(1)).alias("laps"), F.count_distinct("Driver").alias("drivers")
    )
    return per_session.join(listed, ["season", "event_name"], "left_anti").select(
        *K, "laps", "drivers"
    )


ORPHAN_SESSIONS_SQL = """
SELECT season, event_name, session_type, count(*) AS laps, count(DISTINCT Driver) AS drivers
FROM lap_timing
WHERE (season, event_name) NOT IN (SELECT (season, EventName) FROM event_schedule)
GROUP BY ALL
"""


def schedule_anomalies(schedule: DataFrame) -> DataFrame:
    """Calendar weekends listed more than once or with a non-canonical format."""
    fmt = F.col("EventFormat")
    canonical = fmt.isin(list(lookups.CANONICAL_FORMATS))
    agg = schedule.groupBy("season", "EventName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(F.coalesce(fmt, F.lit("NULL")))).alias("formats"),
        F.max((~F.coalesce(canonical, F.lit(False))).cast("int")).alias("_odd"),
    )
    return agg.select(
        "season",
        "EventName",
        "rows",
        "formats",
        (F.col("rows") > 1).alias("repeated"),
        (F.col("_odd") == 1).alias("noncanonical"),
    ).where(F.col("repeated") | F.col("noncanonical"))


SCHEDULE_ANOMALIES_SQL = """
SELECT season, EventName, count(*) AS rows,
    list_sort(list_distinct(list(coalesce(EventFormat, 'NULL')))) AS formats,
    count(*) > 1 AS repeated,
    bool_or(EventFormat IS NULL OR EventFormat NOT IN
            ('conventional', 'sprint', 'sprint_shootout', 'sprint_qualifying', 'testing')) AS noncanonical
FROM event_schedule GROUP BY ALL
HAVING count(*) > 1 OR bool_or(EventFormat IS NULL OR EventFormat NOT IN
            ('conventional', 'sprint', 'sprint_shootout', 'sprint_qualifying', 'testing'))
"""


def late_arrivals(laps: DataFrame, hours: int = 24) -> DataFrame:
    """Per session: rows, rows landed more than ``hours`` after the lap started,
    the largest delay in hours and the last arrival."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("LapStartDate"), F.col("ingested_at"))
    late = F.col("ingested_at") > F.col("LapStartDate") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return laps.groupBy(*K).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(late).alias("late_laps"),
        F.max(delay_us / F.lit(3.6e9)).alias("max_delay_hours"),
        F.max("ingested_at").alias("last_arrival"),
    )


LATE_ARRIVALS_SQL = """
SELECT season, event_name, session_type, count(*) AS laps,
    count(*) FILTER (WHERE ingested_at > LapStartDate + INTERVAL 24 HOUR) AS late_laps,
    max(epoch_us(ingested_at) - epoch_us(LapStartDate)) / 3.6e9 AS max_delay_hours,
    max(ingested_at) AS last_arrival
FROM lap_timing GROUP BY ALL
"""


def lap_gaps(laps: DataFrame) -> DataFrame:
    """Per session and driver: lap range, distinct laps, missing laps, repeated rows, rows without a lap number.

    Lap numbers beyond the range of their type leave the figures that need them NULL.
    """
    per = (
        laps.where(F.col("Driver").isNotNull())
        .groupBy(*K, "Driver")
        .agg(
            F.min("LapNumber").alias("_first"),
            F.max("LapNumber").alias("_last"),
            F.count_distinct("LapNumber").alias("distinct_laps"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("lap_seq").alias("_records"),
            F.count_if(F.col("LapNumber").isNull()).alias("null_laps"),
        )
    )
    return per.where(F.col("_first").isNotNull()).select(
        *K,
        "Driver",
        F.col("_first").try_cast("int").alias("first_lap"),
        F.col("_last").try_cast("int").alias("last_lap"),
        "distinct_laps",
        F.try_subtract(
            F.try_subtract(F.col("_last").try_cast("long"), F.col("_first").try_cast("long")), F.col("distinct_laps") - 1
        ).alias("missing"),
        (F.col("_rows") - F.col("_records")).alias("repeated_rows"),
        "null_laps",
    )


LAP_GAP_REPORT_SQL = scanned_query(
    """
SELECT season, event_name, session_type, Driver, CAST(min(LapNumber) AS INTEGER) AS first_lap,
    CAST(max(LapNumber) AS INTEGER) AS last_lap, count(DISTINCT LapNumber) AS distinct_laps,
    CAST(max(LapNumber) - min(LapNumber) + 1 - count(DISTINCT LapNumber) AS BIGINT) AS missing,
    count(*) - count(DISTINCT lap_seq) AS repeated_rows,
    count(*) FILTER (WHERE LapNumber IS NULL) AS null_laps
FROM l WHERE Driver IS NOT NULL GROUP BY ALL HAVING min(LapNumber) IS NOT NULL
"""
)


def weather_gaps(enriched: DataFrame, weather: DataFrame) -> DataFrame:
    """Per session of the lap table: laps without any weather, laps missing some measures,
    and whether the session has samples at all."""
    nulls = sum(F.col(m).isNull().cast("int") for m in WEATHER_MEASURES)
    n = len(WEATHER_MEASURES)
    per = enriched.groupBy(*K).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(nulls == n).alias("no_weather"),
        F.count_if((nulls > 0) & (nulls < n)).alias("partial"),
    )
    sampled = weather.select(*K).distinct().withColumn("has_samples", F.lit(True))
    return per.join(sampled, K, "left").select(
        *K, "laps", "no_weather", "partial", F.coalesce(F.col("has_samples"), F.lit(False)).alias("has_samples")
    )


WEATHER_GAP_REPORT_SQL = enriched_query(
    """
SELECT season, event_name, session_type, count(*) AS laps,
    count(*) FILTER (WHERE AirTemp IS NULL AND TrackTemp IS NULL AND Humidity IS NULL
                     AND WindSpeed IS NULL AND Rainfall IS NULL) AS no_weather,
    count(*) FILTER (WHERE (CAST(AirTemp IS NULL AS INT) + CAST(TrackTemp IS NULL AS INT)
                            + CAST(Humidity IS NULL AS INT) + CAST(WindSpeed IS NULL AS INT)
                            + CAST(Rainfall IS NULL AS INT)) BETWEEN 1 AND 4) AS partial,
    (season, event_name, session_type) IN (SELECT (season, event_name, session_type) FROM session_weather) AS has_samples
FROM e GROUP BY ALL
"""
)


def event_name_variants(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Tracks reached by two or more event-name spellings, with the lap rows they hold."""
    lap_names = laps.groupBy("event_name").agg(F.count(F.lit(1)).alias("_rows"))
    cal_names = schedule.select(F.col("EventName").alias("event_name")).distinct().withColumn(
        "_listed", F.lit(1)
    )
    names = lap_names.join(cal_names, "event_name", "full_outer").withColumn(
        "track_id", track_id("event_name")
    )
    agg = names.groupBy("track_id").agg(
        F.array_sort(F.collect_list("event_name")).alias("names"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("lap_rows"),
        F.coalesce(F.sum("_listed"), F.lit(0)).cast("long").alias("in_schedule"),
    )
    return agg.where(F.size("names") >= 2)


def session_lap_counts(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Per session found in laps or weather: rows, distinct records and drivers,
    distinct weather samples, first and last arrival of laps."""
    lap_side = laps.groupBy(*K).agg(
        F.count(F.lit(1)).alias("lap_rows"),
        F.count_distinct("lap_seq").alias("distinct_records"),
        F.count_distinct("Driver").alias("drivers"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
    )
    wx_side = weather.groupBy(*K).agg(F.count_distinct("sample_id").alias("weather_samples"))
    joined = lap_side.join(wx_side, K, "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        *K,
        F.coalesce("lap_rows", zero).alias("lap_rows"),
        F.coalesce("distinct_records", zero).alias("distinct_records"),
        F.coalesce("drivers", zero).alias("drivers"),
        F.coalesce("weather_samples", zero).alias("weather_samples"),
        "first_arrival",
        "last_arrival",
    )


SESSION_LAP_COUNTS_SQL = """
WITH a AS (SELECT season, event_name, session_type, count(*) AS lap_rows, count(DISTINCT lap_seq) AS distinct_records,
                  count(DISTINCT Driver) AS drivers, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
           FROM lap_timing GROUP BY ALL),
     w AS (SELECT season, event_name, session_type, count(DISTINCT sample_id) AS weather_samples
           FROM session_weather GROUP BY ALL)
SELECT season, event_name, session_type, coalesce(lap_rows, 0) AS lap_rows,
    coalesce(distinct_records, 0) AS distinct_records, coalesce(drivers, 0) AS drivers,
    coalesce(weather_samples, 0) AS weather_samples, first_arrival, last_arrival
FROM a FULL OUTER JOIN w USING (season, event_name, session_type)
"""


def session_status(
    laps: DataFrame, schedule: DataFrame, weather: DataFrame, enriched: DataFrame
) -> DataFrame:
    """For every conventional race weekend: laps landed, laps kept, weather present, status.

    Status is 'empty' without laps, 'invalid' when a lap record does not fit
    its declared type (the session is then left out of the lap table whole),
    'ok' otherwise, even when every lap fails the lap-time filter.
    """
    sessions = selected_weekends(schedule).withColumn("session_type", F.lit(lookups.RACE_SESSION))
    race = laps.where(F.col("session_type") == F.lit(lookups.RACE_SESSION))
    bad = F.max(malformed_lap(race).cast("int"))
    raw = race.groupBy(*K).agg(F.count(F.lit(1)).alias("raw_laps"), bad.alias("_bad"))
    kept = enriched.groupBy(*K).agg(F.count(F.lit(1)).alias("kept_laps"))
    wx = weather.select(*K).distinct().withColumn("has_weather", F.lit(True))
    out = sessions.join(raw, K, "left").join(kept, K, "left").join(wx, K, "left")
    raw_laps = F.coalesce(F.col("raw_laps"), F.lit(0).cast("long"))
    status = F.when(raw_laps == 0, "empty").when(F.col("_bad") == 1, "invalid").otherwise("ok")
    return out.select(
        *K,
        status.alias("status"),
        raw_laps.alias("raw_laps"),
        F.coalesce(F.col("kept_laps"), F.lit(0).cast("long")).alias("kept_laps"),
        F.coalesce(F.col("has_weather"), F.lit(False)).alias("has_weather"),
    )


SESSION_STATUS_SQL = enriched_query(
    """
, bd AS (SELECT DISTINCT season, event_name, session_type FROM lap_timing
         WHERE session_type = 'R' AND (
             (CAST(LapNumber AS VARCHAR) NOT IN ('nan', '-nan') AND (LapNumber <> floor(LapNumber)
                 OR LapNumber < -2147483648 OR LapNumber > 2147483647))
             OR (CAST(Stint AS VARCHAR) NOT IN ('nan', '-nan') AND (Stint <> floor(Stint)
                 OR Stint < -2147483648 OR Stint > 2147483647)))),
ses AS (SELECT DISTINCT season, EventName AS event_name, 'R' AS session_type FROM event_schedule
          WHERE EventFormat = 'conventional'),
r AS (SELECT season, event_name, session_type, count(*) AS raw_laps FROM lap_timing GROUP BY ALL),
k AS (SELECT season, event_name, session_type, count(*) AS kept_laps FROM e GROUP BY ALL)
SELECT ses.season, ses.event_name, ses.session_type,
    CASE WHEN coalesce(r.raw_laps, 0) = 0 THEN 'empty'
         WHEN (ses.season, ses.event_name, ses.session_type) IN (SELECT (season, event_name, session_type) FROM bd)
         THEN 'invalid' ELSE 'ok' END AS status,
    coalesce(r.raw_laps, 0) AS raw_laps, coalesce(k.kept_laps, 0) AS kept_laps,
    (ses.season, ses.event_name, ses.session_type) IN
        (SELECT (season, event_name, session_type) FROM session_weather) AS has_weather
FROM ses LEFT JOIN r USING (season, event_name, session_type)
LEFT JOIN k USING (season, event_name, session_type)
"""
)


def write_quarantine(dropped: DataFrame, path: str) -> str:
    """Write dropped lap rows apart from the lap table, one folder per reason."""
    dropped.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("reason").parquet(path)
    return path


def read_quarantine(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Quarantined lap rows; ``schema`` is theirs, as a folder without any has none."""
    return spark.read.schema(schema).parquet(path).select(
        "lap_seq", *K, "Driver", "LapNumber", "LapTime", "reason"
    )


def run_dropped_laps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lap rows the enrichment leaves out, with the first reason, written to a
    quarantine folder and read back from it."""
    schedule, laps, _ = read_inputs(spark, folder)
    dropped = dropped_laps(laps, schedule)
    path = write_quarantine(dropped, scratch_path(spark, "quarantine"))
    return read_quarantine(spark, path, dropped.schema)


def run_duplicate_lap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids that landed more than once."""
    raw = spark.read.parquet(table_path(folder, "lap_timing"))
    return duplicate_records(raw)


def run_orphan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose weekend is missing from the calendar."""
    schedule, laps, _ = read_inputs(spark, folder)
    return orphan_sessions(laps, schedule)


def run_schedule_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar entries listed twice or with a non-canonical format."""
    return schedule_anomalies(read_schedule(spark, table_path(folder, "event_schedule")))


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, lap rows that landed more than a day after the lap."""
    return late_arrivals(read_laps(spark, table_path(folder, "lap_timing")))


def run_lap_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing laps per driver and session over all landed sessions."""
    return lap_gaps(read_laps(spark, table_path(folder, "lap_timing")))


def run_weather_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per race session of the lap table, laps lacking weather."""
    schedule, laps, weather = read_inputs(spark, folder)
    return weather_gaps(enrich_laps(laps, schedule, weather, lap_columns=()), weather)


def run_event_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Event-name spellings that split one track."""
    schedule, laps, _ = read_inputs(spark, folder)
    return event_name_variants(laps, schedule)


def run_session_lap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of landed laps and weather per session."""
    laps = read_laps(spark, table_path(folder, "lap_timing"))
    weather = read_weather(spark, table_path(folder, "session_weather"))
    return session_lap_counts(laps, weather)


def run_session_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every conventional race session of the calendar."""
    schedule, laps, weather = read_inputs(spark, folder)
    return session_status(laps, schedule, weather, enriched_from_folder(spark, folder, lap_columns=()))
