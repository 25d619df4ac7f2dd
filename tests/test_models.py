"""Approximate answers within their stated error, least squares against numpy,
and the lap-time model against a held-out season."""

import math

import numpy as np
from pyspark.sql import functions as F

from lapforge.operators.filters import unflagged_laps
from lapforge.plans import models
from lapforge.plans.enrich import enriched_from_folder
from lapforge.sources import read_laps, table_path


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quantiles_within_rank_error(spark, data_dir):
    e = enriched_from_folder(spark, f"{data_dir}/sf0.01")
    got = models.approx_lap_time_quantiles(e).collect()
    clean = unflagged_laps(e).select("track_id", "LapTime").toPandas()
    for r in got:
        vals = clean[clean.track_id == r.track_id].LapTime.tolist()
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q)


def test_distinct_counts_within_five_percent(spark, data_dir):
    laps = read_laps(spark, table_path(f"{data_dir}/odd", "lap_timing"))
    got = {r.season: r for r in models.approx_distinct_drivers(laps).collect()}
    exact = laps.groupBy("season").agg(
        F.count_distinct("Driver").alias("d"),
        F.count_distinct("event_name", "session_type").alias("s"),
        F.count(F.lit(1)).alias("n"),
    )
    for r in exact.collect():
        g = got[r.season]
        assert g.rows == r.n
        assert abs(g.drivers - r.d) <= math.ceil(0.05 * r.d)
        assert abs(g.sessions - r.s) <= math.ceil(0.05 * r.s)


def test_fit_matches_numpy(spark, data_dir):
    e = enriched_from_folder(spark, f"{data_dir}/sf0.01")
    fits = {(r.track_id, r.compound_normalized): r for r in models.tyre_degradation_fit(e).collect()}
    train = (
        unflagged_laps(e)
        .where("stint_lap is not null and compound_normalized <> 'unknown'")
        .select("track_id", "compound_normalized", "stint_lap", "LapTime")
        .toPandas()
    )
    assert fits
    for (t, c), r in fits.items():
        g = train[(train.track_id == t) & (train.compound_normalized == c)]
        slope, intercept = np.polyfit(g.stint_lap.astype(float), g.LapTime, 1)
        assert r.n == len(g)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6)
        resid = g.LapTime - (intercept + slope * g.stint_lap)
        r2 = 1 - (resid**2).sum() / ((g.LapTime - g.LapTime.mean()) ** 2).sum()
        assert math.isclose(r.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_pace_model_beats_race_mean_on_held_out_laps(spark, data_dir):
    e = enriched_from_folder(spark, f"{data_dir}/sf0.1")
    held = F.pmod(F.xxhash64("lap_seq"), F.lit(5)) == 0
    train, test = e.where(~held), unflagged_laps(e.where(held))
    model = models.fit_pace_model(train)
    pace = models.race_pace(train)
    pred = models.predict_lap_times(test, model, pace).where("predicted_lap is not null")
    scored = pred.join(pace, ["season", "event_name"]).select(
        F.avg(F.abs(F.col("LapTime") - F.col("predicted_lap"))).alias("model"),
        F.avg(F.abs(F.col("LapTime") - F.col("race_mean"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert scored.n > 1000
    assert scored.model < scored.baseline


def test_strategy_prediction_shape(spark, data_dir):
    e = enriched_from_folder(spark, f"{data_dir}/sf0.01")
    out = models.predict_strategies(e, models.fit_pace_model(e)).collect()
    races = e.select("season", "event_name").distinct().count()
    assert len(out) == races * len(models.DEFAULT_STRATEGIES)
    for r in out:
        if r.predicted_time is not None:
            assert r.predicted_time > r.race_laps * 30
            assert r.rank >= 1


def test_pace_model_matches_numpy_on_relative_times(spark, data_dir):
    e = enriched_from_folder(spark, f"{data_dir}/sf0.01")
    clean = unflagged_laps(e).select("season", "event_name", "track_id", "compound_normalized", "stint_lap", "LapTime").toPandas()
    clean["rel"] = clean.LapTime - clean.groupby(["season", "event_name"]).LapTime.transform("mean")
    train = clean[clean.stint_lap.notna() & (clean.compound_normalized != "unknown")]
    got = {(r.track_id, r.compound_normalized): r for r in models.fit_pace_model(e).collect()}
    assert got
    for (t, c), r in got.items():
        g = train[(train.track_id == t) & (train.compound_normalized == c)]
        slope, offset = np.polyfit(g.stint_lap.astype(float), g.rel, 1)
        assert r.n == len(g)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.offset, offset, rel_tol=1e-6, abs_tol=1e-7)
