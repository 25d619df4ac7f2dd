"""Backward as-of join of weather samples onto laps, per session.

Rule: among the session's samples whose clock is at or before the lap's clock,
the one latest in file order (largest ``wx_seq``) is in force. When none
qualifies, or the lap has no clock, the session's first sample in file order
is used, whatever its clock. Measures of the chosen sample are copied as they
are, NULLs included.

As the clock advances the set of qualifying samples only grows, so the choice
is a step function of the lap clock. ``weather_steps`` turns each session's
samples into non-overlapping clock intervals ``[_lo, _hi)``, each holding the
sample in force, with the first-sample fallback below the earliest clock. A
lap then matches exactly one interval through an equi-join on the session key
plus a range condition. The interval table is one row per distinct sample
clock, far smaller than the laps: Spark broadcasts it when its measured size
allows and otherwise plans a sort-merge join whose skewed session partitions
adaptive execution splits. No step of the join partitions laps by session
alone on a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.operators.copies import collapse_copies
from lapforge.schemas import SESSION_KEY, WEATHER_MEASURES

LO, HI, SAMPLE, INVALID = "_lo", "_hi", "_wx", "_invalid_session"
CLOCK_MIN = -(2**63)


def weather_steps(
    weather: DataFrame,
    measures: Iterable[str] = WEATHER_MEASURES,
    clock: str = "Time",
    order: str = "wx_seq",
    sample_id: str | None = "sample_id",
) -> DataFrame:
    """Per session, the clock intervals of the step function and their sample.

    Output: session key, ``_lo`` (inclusive, BIGINT clock), ``_hi`` (exclusive,
    NULL for no upper end) and ``_wx``, a struct of ``order`` and the measures.

    A session's samples are bounded by its length (about one a minute, one set
    per session however many cars run), so the samples are shuffled once by
    session and every later step (copy removal, per-clock reduction, running
    maximum, fallback row) runs inside that one stage.
    """
    measures = list(measures)
    key = list(SESSION_KEY)
    # File position decides between samples; a source without it falls back
    # to clock order.
    position = F.coalesce(F.col(order), F.col(clock)).alias(order)
    cols = [*key, F.col(clock), position, *measures, *([sample_id] if sample_id else [])]
    src = weather.select(*cols).repartition(*key)
    if sample_id:
        src = collapse_copies(src).drop("_copies", sample_id)
    packed = src.select(*key, clock, F.struct(order, *measures).alias(SAMPLE))
    per_clock = packed.groupBy(*key, clock).agg(
        F.max(SAMPLE).alias("_last"), F.min(SAMPLE).alias("_first")
    )
    session = Window.partitionBy(*key)
    by_clock = session.orderBy(F.col(clock).asc_nulls_first())
    t = F.col(clock)
    ranked = per_clock.select(
        *key,
        t,
        F.lead(t, 1).over(by_clock).alias("_next"),
        F.max(F.when(t.isNotNull(), F.col("_last")))
        .over(by_clock.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_in_force"),
        F.row_number().over(by_clock).alias("_rn"),
        F.min("_first").over(session).alias("_first_sample"),
        F.min(t).over(session).alias("_first_clock"),
    )
    lo_min = F.lit(CLOCK_MIN).cast("long")
    fallback = F.struct(lo_min.alias(LO), F.col("_first_clock").alias(HI), F.col("_first_sample").alias(SAMPLE))
    step = F.struct(t.alias(LO), F.col("_next").alias(HI), F.col("_in_force").alias(SAMPLE))
    rows = F.array(
        F.when(F.col("_rn") == 1, fallback), F.when(t.isNotNull(), step)
    )
    return (
        ranked.select(*key, F.explode(rows).alias("_i"))
        .where(F.col("_i").isNotNull())
        .select(*key, "_i.*")
    )


def session_context(steps: DataFrame, invalid_sessions: DataFrame | None = None) -> DataFrame:
    """Weather intervals per session, each marked with the session's validity.

    An invalid session without weather gets one interval covering the whole
    clock, so every one of its laps meets the mark in the same join.
    """
    key = list(SESSION_KEY)
    if invalid_sessions is None:
        return steps.withColumn(INVALID, F.lit(None).cast("boolean"))
    marks = invalid_sessions.select(*key).distinct().withColumn(INVALID, F.lit(True))
    joined = steps.join(marks, key, "full_outer")
    return joined.select(
        *key,
        F.coalesce(F.col(LO), F.lit(CLOCK_MIN).cast("long")).alias(LO),
        F.col(HI),
        F.col(SAMPLE),
        F.col(INVALID),
    )


def attach_weather(
    laps: DataFrame,
    context: DataFrame,
    clock: str = "Time",
    measures: Iterable[str] = WEATHER_MEASURES,
    keep_invalid: bool = False,
) -> DataFrame:
    """Left-join each lap to the interval containing its clock; add the measures.

    ``clock`` is the lap's BIGINT session clock; a NULL clock takes the
    first-sample fallback. Laps of sessions marked invalid are dropped unless
    ``keep_invalid``. Existing columns named like a measure are replaced.
    """
    measures = list(measures)
    key = list(SESSION_KEY)
    t = F.coalesce(F.col(clock), F.lit(CLOCK_MIN).cast("long")).alias("_t")
    left = laps.drop(*[m for m in measures if m in laps.columns]).withColumn("_t", t)
    ctx = context.select(
        *[F.col(k).alias(f"_c_{k}") for k in key], F.col(LO), F.col(HI), F.col(SAMPLE), F.col(INVALID)
    )
    cond = [left[k] == ctx[f"_c_{k}"] for k in key]
    cond.append(left["_t"] >= ctx[LO])
    cond.append(ctx[HI].isNull() | (left["_t"] < ctx[HI]))
    joined = left.join(ctx, cond, "left")
    if not keep_invalid:
        joined = joined.where(~F.coalesce(F.col(INVALID), F.lit(False)))
    return joined.select(
        *[F.col(c) for c in left.columns if c != "_t"],
        *[F.col(f"{SAMPLE}.{m}").alias(m) for m in measures],
    )


def weather_asof(
    laps: DataFrame,
    weather: DataFrame,
    clock: str = "Time",
    measures: Iterable[str] = WEATHER_MEASURES,
) -> DataFrame:
    """Laps with the measures of the weather sample in force at each lap's clock."""
    return attach_weather(laps, session_context(weather_steps(weather, measures)), clock, measures)
