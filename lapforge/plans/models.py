"""Approximate summaries and tyre models built from the enriched lap table.

Approximate answers use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), whose partial states combine on the map side, so
a track or season holding a large share of the laps costs one small sketch per
task rather than one large group.

The tyre model is ordinary least squares of lap time on lap-of-stint per track
and compound, solved from running sums. The pace model fits the same line to
lap times relative to each race's mean pace; the strategy prediction evaluates
each race under a list of pit strategies with it in closed form, without
expanding laps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.operators.filters import unflagged_laps
from lapforge.plans.enrich import enriched_from_folder
from lapforge.plans.sql import enriched_query
from lapforge.session import materialize
from lapforge.schemas import SESSION_KEY
from lapforge.sources import read_laps, table_path

K = list(SESSION_KEY)

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def approx_lap_time_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per track: exact count and approximate 10th, 50th and 90th percentile of unflagged laps."""
    q = F.percentile_approx("LapTime", [0.1, 0.5, 0.9], accuracy)
    agg = unflagged_laps(enriched).groupBy("track_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "track_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def approx_distinct_drivers(laps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per season over all landed laps: exact rows, approximate distinct drivers and sessions."""
    return laps.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("Driver", rsd).alias("drivers"),
        F.approx_count_distinct(F.struct("event_name", "session_type"), rsd).alias("sessions"),
    )


def approx_session_medians(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per session and driver: exact lap count and approximate median lap time."""
    return (
        enriched.where(F.col("Driver").isNotNull())
        .groupBy(*K, "Driver")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("LapTime", 0.5, accuracy).alias("approx_median"),
        )
    )


def tyre_degradation_fit(enriched: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per track and compound: least-squares intercept and slope of unflagged lap time
    on lap of stint, with the row count and the coefficient of determination.

    Fits need ``min_rows`` training rows and two distinct stint laps; r2 is NULL
    when lap times do not vary.
    """
    train = unflagged_laps(enriched).where(
        F.col("stint_lap").isNotNull() & (F.col("compound_normalized") != F.lit(lookups.UNKNOWN_COMPOUND))
    )
    x, y = F.col("stint_lap").cast("double"), F.col("LapTime")
    agg = train.groupBy("track_id", "compound_normalized").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
        F.min(x).alias("_x0"),
        F.max(x).alias("_x1"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.where((F.col("n") >= min_rows) & (F.col("_x1") > F.col("_x0"))).select(
        "track_id",
        "compound_normalized",
        "n",
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        r2.alias("r2"),
    )


TYRE_DEGRADATION_FIT_SQL = enriched_query(
    """
SELECT track_id, compound_normalized, count(*) AS n,
    regr_intercept(LapTime, stint_lap) AS intercept, regr_slope(LapTime, stint_lap) AS slope,
    CASE WHEN var_pop(LapTime) > 0 THEN regr_r2(LapTime, stint_lap) END AS r2
FROM e
WHERE NOT is_outlier AND NOT is_safety_car AND stint_lap IS NOT NULL AND compound_normalized <> 'unknown'
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT stint_lap) >= 2
"""
)

PACE_MODEL_SQL = enriched_query(
    """
, c AS (SELECT *, LapTime - avg(LapTime) OVER (PARTITION BY season, event_name) AS rel
        FROM e WHERE NOT is_outlier AND NOT is_safety_car)
SELECT track_id, compound_normalized, count(*) AS n,
    avg(rel) - (CASE WHEN var_pop(stint_lap) > 1e-12 THEN regr_slope(rel, stint_lap) ELSE 0 END)
        * avg(stint_lap) AS offset,
    CASE WHEN var_pop(stint_lap) > 1e-12 THEN regr_slope(rel, stint_lap) ELSE 0 END AS slope
FROM c WHERE stint_lap IS NOT NULL AND compound_normalized <> 'unknown'
GROUP BY ALL
"""
)


# Pit strategies evaluated by default: name and stints as (compound, share of
# the race distance).
DEFAULT_STRATEGIES: list[tuple[str, list[tuple[str, float]]]] = [
    ("medium-hard", [("medium", 0.4), ("hard", 0.6)]),
    ("soft-hard", [("soft", 0.3), ("hard", 0.7)]),
    ("hard-medium", [("hard", 0.6), ("medium", 0.4)]),
    ("soft-medium-soft", [("soft", 0.3), ("medium", 0.4), ("soft", 0.3)]),
    ("medium-hard-soft", [("medium", 0.35), ("hard", 0.45), ("soft", 0.2)]),
]


def _strategy_literal(strategies: Sequence[tuple[str, Sequence[tuple[str, float]]]]):
    """Strategies as a constant array of (name, stints); each stint carries the
    share of the distance covered before it starts and when it ends, the last
    one ending at the flag so rounded stints always add up to the distance."""
    items = []
    for name, stints in strategies:
        total = sum(share for _, share in stints)
        start, stint_structs = 0.0, []
        for i, (compound, share) in enumerate(stints):
            end = 1.0 if i == len(stints) - 1 else start + share / total
            stint_structs.append(
                F.struct(
                    F.lit(compound).alias("compound"),
                    F.lit(start).alias("start"),
                    F.lit(end).alias("end"),
                )
            )
            start = end
        items.append(F.struct(F.lit(name).alias("name"), F.array(*stint_structs).alias("stints")))
    return F.array(*items)


RACE = ["season", "event_name"]


def race_compound_stats(enriched: DataFrame) -> DataFrame:
    """One pass over the enriched laps: per race and compound, the sums that
    race means, race lengths and the pace model are computed from.

    Clean laps are the unflagged ones; training laps are clean laps with a
    lap of stint and a known compound.
    """
    clean = ~F.col("is_outlier") & ~F.col("is_safety_car")
    train = clean & F.col("stint_lap").isNotNull() & (
        F.col("compound_normalized") != F.lit(lookups.UNKNOWN_COMPOUND)
    )
    y = F.col("LapTime")
    x = F.col("stint_lap").cast("double")
    return enriched.groupBy(*RACE, "track_id", "compound_normalized").agg(
        F.max("LapNumber").alias("_last_lap"),
        F.max("pit_loss_time").alias("_pit"),
        F.count_if(clean).alias("_cn"),
        F.sum(F.when(clean, y)).alias("_cy"),
        F.count_if(train).alias("_tn"),
        F.sum(F.when(train, x)).alias("_tx"),
        F.sum(F.when(train, y)).alias("_ty"),
        F.sum(F.when(train, x * x)).alias("_txx"),
        F.sum(F.when(train, x * y)).alias("_txy"),
    )


def races_from_stats(stats: DataFrame) -> DataFrame:
    """Per race: distance (highest lap number), pit-lane loss and mean clean lap."""
    return stats.groupBy(*RACE, "track_id").agg(
        F.max("_last_lap").alias("race_laps"),
        F.max("_pit").alias("pit_loss_time"),
        F.try_divide(F.sum("_cy"), F.sum("_cn").cast("double")).alias("race_mean"),
    )


def model_from_stats(stats: DataFrame, min_rows: int = 1) -> DataFrame:
    """Least squares of (lap time - race mean) on lap of stint per track and compound."""
    means = races_from_stats(stats).select(*RACE, "race_mean")
    per_race = stats.where(F.col("_tn") > 0).join(means, RACE)
    m = F.col("race_mean")
    agg = per_race.groupBy("track_id", "compound_normalized").agg(
        F.sum("_tn").alias("n"),
        F.sum("_tx").alias("_sx"),
        F.sum(F.col("_ty") - F.col("_tn") * m).alias("_sr"),
        F.sum("_txx").alias("_sxx"),
        F.sum(F.col("_txy") - m * F.col("_tx")).alias("_sxr"),
    )
    n = F.col("n").cast("double")
    mean_x, mean_r = F.col("_sx") / n, F.col("_sr") / n
    var_x = F.col("_sxx") / n - mean_x * mean_x
    cov = F.col("_sxr") / n - mean_x * mean_r
    slope = F.when(var_x > F.lit(1e-12), cov / var_x).otherwise(F.lit(0.0))
    return agg.where(F.col("n") >= min_rows).select(
        "track_id",
        "compound_normalized",
        "n",
        (mean_r - slope * mean_x).alias("offset"),
        slope.alias("slope"),
    )


def fit_pace_model(enriched: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per track and compound: lap time relative to the race's mean unflagged lap,
    as an offset plus a slope per lap of stint (least squares).

    Track pace moves from season to season, so the model describes how a
    compound and its wear shift a lap against the pace of the same race.
    Computed from one pass over the laps (``race_compound_stats``).
    """
    return model_from_stats(materialize(race_compound_stats(enriched)), min_rows)


def predict_lap_times(laps: DataFrame, model: DataFrame, race_pace: DataFrame) -> DataFrame:
    """Predicted time of each lap: the race's mean pace (``race_pace``: season,
    event_name, race_mean) plus its compound's offset and wear at its lap of stint."""
    joined = laps.join(race_pace, RACE, "left").join(
        model.select("track_id", "compound_normalized", "offset", "slope"),
        ["track_id", "compound_normalized"],
        "left",
    )
    pred = F.col("race_mean") + F.col("offset") + F.col("slope") * F.col("stint_lap").cast("double")
    return joined.withColumn("predicted_lap", pred).drop("offset", "slope", "race_mean")


def race_pace(enriched: DataFrame) -> DataFrame:
    """Mean unflagged lap of each race."""
    return unflagged_laps(enriched).groupBy(*RACE).agg(F.avg("LapTime").alias("race_mean"))


def predict_strategies(
    enriched: DataFrame,
    model: DataFrame | None = None,
    strategies: Sequence[tuple[str, Sequence[tuple[str, float]]]] = DEFAULT_STRATEGIES,
) -> DataFrame:
    """Predicted race time of each race under each pit strategy, ranked per race.

    A stint of n laps on a compound costs n·(race mean + offset) + slope·n(n+1)/2
    seconds; every stop adds the track's pit-lane loss. The race distance is
    the race's highest lap number. A strategy using a compound the model has
    not seen at the track gets no prediction. Without ``model`` the pace model
    is fitted on the same laps; races and model then share one pass over them.
    """
    stats = materialize(race_compound_stats(enriched))
    races = races_from_stats(stats)
    if model is None:
        model = model_from_stats(stats)
    plans = races.withColumn("_s", F.explode(_strategy_literal(strategies))).select(
        *RACE,
        "track_id",
        "race_laps",
        "pit_loss_time",
        "race_mean",
        F.col("_s.name").alias("strategy"),
        (F.size("_s.stints") - 1).alias("stops"),
        F.explode("_s.stints").alias("_st"),
    )
    laps = F.col("race_laps").cast("double")
    stints = plans.select(
        "*",
        F.col("_st.compound").alias("compound_normalized"),
        (F.round(laps * F.col("_st.end")) - F.round(laps * F.col("_st.start"))).alias("_n"),
    )
    per_plan = stints.join(model, ["track_id", "compound_normalized"], "left")
    n = F.col("_n")
    cost = n * (F.col("race_mean") + F.col("offset")) + F.col("slope") * n * (n + 1) / 2
    summed = per_plan.groupBy(*RACE, "track_id", "race_laps", "pit_loss_time", "strategy", "stops").agg(
        F.sum(cost).alias("_laps_time"),
        F.count(cost).alias("_fitted"),
        F.count(F.lit(1)).alias("_stints"),
    )
    predicted = F.when(
        F.col("_fitted") == F.col("_stints"),
        F.col("_laps_time") + F.col("stops") * F.col("pit_loss_time"),
    )
    out = summed.select(
        *RACE,
        "track_id",
        "strategy",
        F.col("stops").cast("int").alias("stops"),
        F.col("race_laps").cast("int").alias("race_laps"),
        predicted.alias("predicted_time"),
    )
    w = Window.partitionBy(*RACE).orderBy(F.col("predicted_time").asc_nulls_last())
    return out.withColumn(
        "rank", F.when(F.col("predicted_time").isNotNull(), F.rank().over(w)).cast("int")
    )


def run_approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lap-time percentiles per track over unflagged race laps."""
    return approx_lap_time_quantiles(enriched_from_folder(spark, folder, lap_columns=()))


def run_approx_distinct_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct drivers and sessions per season over all landed laps."""
    return approx_distinct_drivers(read_laps(spark, table_path(folder, "lap_timing")))


def run_approx_session_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median lap per race session and driver."""
    return approx_session_medians(enriched_from_folder(spark, folder, lap_columns=()))


def run_tyre_degradation_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Tyre degradation lines per track and compound."""
    return tyre_degradation_fit(enriched_from_folder(spark, folder, lap_columns=()))


def run_pace_model(spark: SparkSession, folder: str) -> DataFrame:
    """Race-relative tyre model per track and compound over all races of a landing folder."""
    return fit_pace_model(enriched_from_folder(spark, folder, lap_columns=()))


def run_lap_time_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Race time of every race under the default pit strategies, from the pace
    model fitted on all races."""
    return predict_strategies(enriched_from_folder(spark, folder, lap_columns=()))
