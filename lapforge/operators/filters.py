"""Row selections of the pipeline: weekends, seasons, session types, lap times."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.functions import ns_to_seconds, plausible_lap
from lapforge.sources import MALFORMED


def conventional_events(schedule: DataFrame, event_format: str = lookups.CONVENTIONAL_FORMAT) -> DataFrame:
    """Calendar rows whose format is exactly the given one (case and spaces count).

    Rows that a text source marks as malformed are left out.
    """
    if MALFORMED in schedule.columns:
        schedule = schedule.where(~F.col(MALFORMED)).drop(MALFORMED)
    return schedule.where(F.col("EventFormat") == F.lit(event_format))


def selected_weekends(schedule: DataFrame, event_format: str = lookups.CONVENTIONAL_FORMAT) -> DataFrame:
    """Distinct (season, event_name) of the weekends to ingest; a repeated listing counts once."""
    return (
        conventional_events(schedule, event_format)
        .select("season", F.col("EventName").alias("event_name"))
        .distinct()
    )


def season_filter(
    laps: DataFrame,
    seasons: Iterable[int] | None = lookups.DEFAULT_SEASONS,
    session_type: str | None = lookups.RACE_SESSION,
) -> DataFrame:
    """Lap records of the chosen seasons (None: all) and one exact session type (None: all)."""
    out = laps
    if seasons is not None:
        out = out.where(F.col("season").isin(sorted({int(s) for s in seasons})))
    if session_type is not None:
        out = out.where(F.col("session_type") == F.lit(session_type))
    return out


def scheduled_laps(
    laps: DataFrame,
    schedule: DataFrame,
    session_type: str = lookups.RACE_SESSION,
    seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Records (laps, or weather samples) of one session type whose weekend is a
    conventional calendar entry.

    A left-semi join never multiplies laps, whatever the calendar repeats. The
    calendar side is small next to the laps; Spark broadcasts it when its
    measured size is under the broadcast threshold and otherwise plans a
    sort-merge semi join whose skewed partitions adaptive execution splits.
    """
    weekends = conventional_events(schedule).select("season", F.col("EventName").alias("event_name"))
    picked = season_filter(laps, seasons, session_type)
    if seasons is not None:
        weekends = weekends.where(F.col("season").isin(sorted({int(s) for s in seasons})))
    return picked.join(weekends, ["season", "event_name"], "left_semi").select(*laps.columns)


def valid_laps(laps: DataFrame, column: str = "LapTime", nanoseconds: bool = True) -> DataFrame:
    """Rows whose lap time lies strictly between 30 and 300 seconds; NULL is dropped."""
    secs = ns_to_seconds(column) if nanoseconds else F.col(column)
    return laps.where(plausible_lap(secs))


def clean_laps(enriched: DataFrame) -> DataFrame:
    """Enriched laps that are not outliers; safety-car laps stay."""
    return enriched.where(~F.col("is_outlier"))


def unflagged_laps(enriched: DataFrame) -> DataFrame:
    """Enriched laps with neither flag: the representative racing laps."""
    return enriched.where(~F.col("is_outlier") & ~F.col("is_safety_car"))
