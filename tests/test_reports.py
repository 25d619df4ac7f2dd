"""Reports over small enriched tables, including the empty table."""

from builders import laps, schedule, weather

from lapforge.plans import reports
from lapforge.plans.enrich import enrich_laps
from lapforge.schemas import ENRICHED_SCHEMA


def _enriched(spark, times):
    cal = schedule(spark, [(2024, "Monaco Grand Prix", "conventional")])
    wx = weather(spark, [{"Time": 0}])
    return enrich_laps(laps(spark, [{"LapTime": t} for t in times]), cal, wx)


def test_race_summary_example(spark):
    row = reports.race_summary(_enriched(spark, [90, 90, 200, 90, 90])).collect()[0]
    assert (row.total_laps, row.avg_lap, row.fastest_lap, row.sc_laps) == (5, 112.0, 90.0, 1)


def test_lap_time_stats_example(spark):
    e = _enriched(spark, [88, 90, 92, 250, 260])
    assert e.where("is_outlier").count() == 2
    row = reports.lap_time_stats(e).collect()[0]
    assert (row.fastest, row.average, row.slowest, row.std_dev) == (88.0, 90.0, 92.0, 2.0)


def test_single_row_deviation_is_null(spark):
    row = reports.lap_time_stats(_enriched(spark, [90])).collect()[0]
    assert row.std_dev is None


def test_empty_table(spark):
    empty = spark.createDataFrame([], ENRICHED_SCHEMA)
    q = reports.quality_rates(empty).collect()[0]
    assert (q.null_laptimes, q.outlier_laps, q.sc_laps) == (0, 0, 0)
    assert q.null_pct is None and q.sc_pct is None
    o = reports.dataset_overview(empty).collect()[0]
    assert tuple(o) == (0, 0, 0, 0)
    c = reports.clean_lap_overview(empty).collect()[0]
    assert tuple(c) == (0, 0)
    rows = reports.validation_report(empty).collect()
    overview = {r.metric: r.value for r in rows if r.section == "overview"}
    assert overview == {"total_laps": 0.0, "total_races": 0.0, "total_drivers": 0.0, "total_tracks": 0.0}
    stats = {r.metric: r.value for r in rows if r.section == "lap_times"}
    assert set(stats.values()) == {None}


def test_validation_report_labels(spark):
    rows = reports.validation_report(_enriched(spark, [90, 91, 92, 93, 94])).collect()
    comp = [(r.item, r.metric, r.value) for r in rows if r.section == "compounds"]
    assert comp == [("Soft", "laps", 5.0)]
    seasons = sorted((r.item, r.metric, r.value) for r in rows if r.section == "seasons")
    assert seasons == [("2024", "laps", 5.0), ("2024", "races", 1.0)]
