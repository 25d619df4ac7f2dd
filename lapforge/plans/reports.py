"""Reports over the enriched lap table: race summary and data validation.

Each function takes the enriched laps (the published table or a freshly built
one) and returns a small DataFrame. The validation figures share one pass over
the laps through grouping sets instead of one scan per figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.plans.enrich import enriched_from_folder
from lapforge.plans.sql import enriched_query
from lapforge.session import materialize


def race_summary(enriched: DataFrame) -> DataFrame:
    """Per (season, track, event spelling): laps, mean and best lap time, safety-car laps.

    Ordered by season descending, then event name in byte order.
    """
    return (
        enriched.groupBy("season", "track_id", "event_name")
        .agg(
            F.count(F.lit(1)).alias("total_laps"),
            F.avg("LapTime").alias("avg_lap"),
            F.min("LapTime").alias("fastest_lap"),
            F.sum(F.col("is_safety_car").cast("long")).alias("sc_laps"),
        )
        .orderBy(F.col("season").desc(), F.col("event_name").asc())
    )


RACE_SUMMARY_SQL = enriched_query(
    """
SELECT season, track_id, event_name, count(*) AS total_laps, avg(LapTime) AS avg_lap,
       min(LapTime) AS fastest_lap, CAST(sum(CAST(is_safety_car AS INTEGER)) AS BIGINT) AS sc_laps
FROM e GROUP BY season, track_id, event_name
ORDER BY season DESC, event_name
"""
)


def _overview_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_laps"),
        F.count_distinct(F.concat(F.col("event_name"), F.col("season").cast("string"))).alias(
            "total_races"
        ),
        F.count_distinct("Driver").alias("total_drivers"),
        F.count_distinct("track_id").alias("total_tracks"),
    ]


def dataset_overview(enriched: DataFrame) -> DataFrame:
    """One row: laps, races (name and season), drivers and tracks."""
    return enriched.agg(*_overview_aggs())


DATASET_OVERVIEW_SQL = enriched_query(
    """
SELECT count(*) AS total_laps, count(DISTINCT event_name || CAST(season AS VARCHAR)) AS total_races,
       count(DISTINCT Driver) AS total_drivers, count(DISTINCT track_id) AS total_tracks
FROM e
"""
)


def _quality_counts() -> list[Column]:
    return [
        F.count_if(F.col("LapTime").isNull()).alias("null_laptimes"),
        F.count_if(F.col("is_outlier")).alias("outlier_laps"),
        F.count_if(F.col("is_safety_car")).alias("sc_laps"),
    ]


def _pct(n: str, total: str = "_total") -> Column:
    return (F.try_divide(F.col(n).cast("double"), F.col(total).cast("double")) * F.lit(100.0)).alias(
        n.replace("_laptimes", "_pct").replace("_laps", "_pct")
    )


def quality_rates(enriched: DataFrame) -> DataFrame:
    """One row: missing, outlier and safety-car lap counts and their shares in percent."""
    counts = enriched.agg(*_quality_counts(), F.count(F.lit(1)).alias("_total"))
    return counts.select(
        "null_laptimes",
        "outlier_laps",
        "sc_laps",
        _pct("null_laptimes"),
        _pct("outlier_laps"),
        _pct("sc_laps"),
    )


QUALITY_RATES_SQL = enriched_query(
    """
SELECT CAST(count(*) FILTER (WHERE LapTime IS NULL) AS BIGINT) AS null_laptimes,
       CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS outlier_laps,
       CAST(count(*) FILTER (WHERE is_safety_car) AS BIGINT) AS sc_laps,
       CAST(count(*) FILTER (WHERE LapTime IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100 AS null_pct,
       CAST(count(*) FILTER (WHERE is_outlier) AS DOUBLE) / nullif(count(*), 0) * 100 AS outlier_pct,
       CAST(count(*) FILTER (WHERE is_safety_car) AS DOUBLE) / nullif(count(*), 0) * 100 AS sc_pct
FROM e
"""
)


def _stat_aggs() -> list[Column]:
    t = F.when(F.col("LapTime").isNotNull() & ~F.col("is_outlier"), F.col("LapTime"))
    return [
        F.min(t).alias("fastest"),
        F.avg(t).alias("average"),
        F.max(t).alias("slowest"),
        F.stddev_samp(t).alias("std_dev"),
    ]


def _partial_stats() -> list[Column]:
    """Figures of one group of laps from which ``_merged_stats`` derives those of many."""
    t = F.when(F.col("LapTime").isNotNull() & ~F.col("is_outlier"), F.col("LapTime"))
    return [
        F.min(t).alias("_min"),
        F.max(t).alias("_max"),
        F.count(t).alias("_n"),
        F.avg(t).alias("_mean"),
        F.var_pop(t).alias("_var"),
    ]


def _merged_stats() -> list[Column]:
    n, mean = F.sum("_n"), F.sum(F.col("_n") * F.col("_mean")) / F.nullif(F.sum("_n"), F.lit(0))
    squares = F.sum(F.col("_n") * (F.col("_var") + F.col("_mean") * F.col("_mean")))
    return [
        F.min("_min").alias("fastest"),
        mean.alias("average"),
        F.max("_max").alias("slowest"),
        F.sqrt(F.greatest(squares - n * mean * mean, F.lit(0.0)) / F.nullif(n - 1, F.lit(0))).alias("std_dev"),
    ]


def lap_time_stats(enriched: DataFrame) -> DataFrame:
    """One row: fastest, mean, slowest and sample deviation of non-outlier lap times."""
    return enriched.agg(*_stat_aggs())


LAP_TIME_STATS_SQL = enriched_query(
    """
SELECT min(LapTime) AS fastest, avg(LapTime) AS average, max(LapTime) AS slowest,
       stddev_samp(LapTime) AS std_dev
FROM e WHERE LapTime IS NOT NULL AND NOT is_outlier
"""
)


def compound_distribution(enriched: DataFrame) -> DataFrame:
    """Laps per normalised compound other than unknown, most used first, ties by name."""
    return (
        enriched.where(F.col("compound_normalized") != F.lit(lookups.UNKNOWN_COMPOUND))
        .groupBy("compound_normalized")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("compound_normalized").asc())
    )


COMPOUND_DISTRIBUTION_SQL = enriched_query(
    """
SELECT compound_normalized, count(*) AS count FROM e
WHERE compound_normalized <> 'unknown'
GROUP BY compound_normalized ORDER BY count DESC, compound_normalized
"""
)


def season_breakdown(enriched: DataFrame) -> DataFrame:
    """Per season: laps and distinct event names, latest season first."""
    return (
        enriched.groupBy("season")
        .agg(F.count(F.lit(1)).alias("laps"), F.count_distinct("event_name").alias("races"))
        .orderBy(F.col("season").desc())
    )


SEASON_BREAKDOWN_SQL = enriched_query(
    """
SELECT season, count(*) AS laps, count(DISTINCT event_name) AS races FROM e
GROUP BY season ORDER BY season DESC
"""
)


def clean_lap_overview(enriched: DataFrame) -> DataFrame:
    """One row: non-outlier laps and their distinct drivers."""
    return enriched.where(~F.col("is_outlier")).agg(
        F.count(F.lit(1)).alias("laps"), F.count_distinct("Driver").alias("drivers")
    )


CLEAN_LAP_OVERVIEW_SQL = enriched_query(
    """
SELECT count(*) AS laps, count(DISTINCT Driver) AS drivers FROM e WHERE NOT is_outlier
"""
)


def validation_report(enriched: DataFrame) -> DataFrame:
    """All validation figures as (section, item, metric, value) rows, from one pass.

    Sections: overview, quality, lap_times (item NULL), compounds (item is the
    title-cased compound, metric 'laps') and seasons (item is the season,
    metrics 'laps' and 'races'). The laps are reduced once, to partial figures
    per race, driver and compound; every figure follows from that small table.
    """
    reduced = materialize(
        enriched.groupBy("season", "event_name", "track_id", "Driver", "compound_normalized").agg(
            F.count(F.lit(1)).alias("_laps"), *_quality_counts(), *_partial_stats()
        )
    )
    g = materialize(
        reduced.groupingSets(
            [[], ["compound_normalized"], ["season"]], "compound_normalized", "season"
        ).agg(
            F.grouping_id().alias("_gid"),
            F.sum("_laps").alias("total_laps"),
            *_overview_aggs()[1:],
            *[F.sum(c).alias(c) for c in ("null_laptimes", "outlier_laps", "sc_laps")],
            *_merged_stats(),
            F.count_distinct("event_name").alias("_races"),
        )
    )
    # grouping_id bits: compound is the high bit, season the low bit. The
    # grand-total set yields no row over empty laps, so it is joined onto a
    # one-row frame and its counts default to zero.
    counts = ["total_laps", "total_races", "total_drivers", "total_tracks", "null_laptimes", "outlier_laps", "sc_laps"]
    one = enriched.sparkSession.range(1).select(F.lit(3).alias("_gid"))
    total = one.join(g.where(F.col("_gid") == 3), "_gid", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in counts}
    ).withColumn("_total", F.col("total_laps"))
    null_item = F.lit(None).cast("string")

    def metric(section: str, name: str, value: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            null_item.alias("item"),
            F.lit(name).alias("metric"),
            value.cast("double").alias("value"),
        )

    overview_rows = [metric("overview", m, F.col(m)) for m in ("total_laps", "total_races", "total_drivers", "total_tracks")]
    quality_rows = [metric("quality", m, F.col(m)) for m in ("null_laptimes", "outlier_laps", "sc_laps")]
    for m in ("null_laptimes", "outlier_laps", "sc_laps"):
        pct = F.try_divide(F.col(m).cast("double"), F.col("_total").cast("double")) * F.lit(100.0)
        quality_rows.append(metric("quality", m.replace("_laptimes", "_pct").replace("_laps", "_pct"), pct))
    stat_rows = [metric("lap_times", m, F.col(m)) for m in ("fastest", "average", "slowest", "std_dev")]
    single = total.select(F.explode(F.array(*overview_rows, *quality_rows, *stat_rows)).alias("r")).select("r.*")

    compounds = g.where(
        (F.col("_gid") == 1) & (F.col("compound_normalized") != F.lit(lookups.UNKNOWN_COMPOUND))
    ).select(
        F.lit("compounds").alias("section"),
        F.initcap("compound_normalized").alias("item"),
        F.lit("laps").alias("metric"),
        F.col("total_laps").cast("double").alias("value"),
    )
    seasons = g.where(F.col("_gid") == 2).select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("seasons").alias("section"),
                    F.col("season").cast("string").alias("item"),
                    F.lit("laps").alias("metric"),
                    F.col("total_laps").cast("double").alias("value"),
                ),
                F.struct(
                    F.lit("seasons").alias("section"),
                    F.col("season").cast("string").alias("item"),
                    F.lit("races").alias("metric"),
                    F.col("_races").cast("double").alias("value"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    return single.unionByName(compounds).unionByName(seasons)


VALIDATION_REPORT_SQL = enriched_query(
    """
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS item, metric, value FROM (
    SELECT 'total_laps' AS metric, CAST(count(*) AS DOUBLE) AS value FROM e
    UNION ALL SELECT 'total_races', CAST(count(DISTINCT event_name || CAST(season AS VARCHAR)) AS DOUBLE) FROM e
    UNION ALL SELECT 'total_drivers', CAST(count(DISTINCT Driver) AS DOUBLE) FROM e
    UNION ALL SELECT 'total_tracks', CAST(count(DISTINCT track_id) AS DOUBLE) FROM e)
UNION ALL
SELECT 'quality', NULL, metric, value FROM (
    SELECT 'null_laptimes' AS metric, CAST(count(*) FILTER (WHERE LapTime IS NULL) AS DOUBLE) AS value FROM e
    UNION ALL SELECT 'outlier_laps', CAST(count(*) FILTER (WHERE is_outlier) AS DOUBLE) FROM e
    UNION ALL SELECT 'sc_laps', CAST(count(*) FILTER (WHERE is_safety_car) AS DOUBLE) FROM e
    UNION ALL SELECT 'null_pct', CAST(count(*) FILTER (WHERE LapTime IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100 FROM e
    UNION ALL SELECT 'outlier_pct', CAST(count(*) FILTER (WHERE is_outlier) AS DOUBLE) / nullif(count(*), 0) * 100 FROM e
    UNION ALL SELECT 'sc_pct', CAST(count(*) FILTER (WHERE is_safety_car) AS DOUBLE) / nullif(count(*), 0) * 100 FROM e)
UNION ALL
SELECT 'lap_times', NULL, metric, value FROM (
    SELECT 'fastest' AS metric, min(LapTime) AS value FROM e WHERE LapTime IS NOT NULL AND NOT is_outlier
    UNION ALL SELECT 'average', avg(LapTime) FROM e WHERE LapTime IS NOT NULL AND NOT is_outlier
    UNION ALL SELECT 'slowest', max(LapTime) FROM e WHERE LapTime IS NOT NULL AND NOT is_outlier
    UNION ALL SELECT 'std_dev', stddev_samp(LapTime) FROM e WHERE LapTime IS NOT NULL AND NOT is_outlier)
UNION ALL
SELECT 'compounds', upper(substr(compound_normalized, 1, 1)) || lower(substr(compound_normalized, 2)),
       'laps', CAST(count(*) AS DOUBLE)
FROM e WHERE compound_normalized <> 'unknown' GROUP BY compound_normalized
UNION ALL
SELECT 'seasons', CAST(season AS VARCHAR), 'laps', CAST(count(*) AS DOUBLE) FROM e GROUP BY season
UNION ALL
SELECT 'seasons', CAST(season AS VARCHAR), 'races', CAST(count(DISTINCT event_name) AS DOUBLE) FROM e GROUP BY season
"""
)


def run_race_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (season, track, event spelling): laps, mean and best lap time, safety-car laps, from the enriched race laps of a landing folder."""
    return race_summary(enriched_from_folder(spark, folder, lap_columns=()))


def run_dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: laps, races (name and season), drivers and tracks, from the enriched race laps of a landing folder."""
    return dataset_overview(enriched_from_folder(spark, folder, lap_columns=()))


def run_quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One row: missing, outlier and safety-car lap counts and their shares in percent, from the enriched race laps of a landing folder."""
    return quality_rates(enriched_from_folder(spark, folder, lap_columns=()))


def run_lap_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row: fastest, mean, slowest and sample deviation of non-outlier lap times, from the enriched race laps of a landing folder."""
    return lap_time_stats(enriched_from_folder(spark, folder, lap_columns=()))


def run_compound_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Laps per normalised compound other than unknown, most used first, ties by name, from the enriched race laps of a landing folder."""
    return compound_distribution(enriched_from_folder(spark, folder, lap_columns=()))


def run_season_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: laps and distinct event names, latest season first, from the enriched race laps of a landing folder."""
    return season_breakdown(enriched_from_folder(spark, folder, lap_columns=()))


def run_clean_lap_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: non-outlier laps and their distinct drivers, from the enriched race laps of a landing folder."""
    return clean_lap_overview(enriched_from_folder(spark, folder, lap_columns=()))


def run_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """All validation figures as (section, item, metric, value) rows, from one pass, from the enriched race laps of a landing folder."""
    return validation_report(enriched_from_folder(spark, folder, lap_columns=()))
