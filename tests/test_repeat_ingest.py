"""Ingests that are repeated, and merges that remove a season's last lap."""

from lapforge.jobs.ingest import season_ingest
from lapforge.session import scratch_path
from lapforge.sinks.store import read_laps_parquet


def published(spark, path):
    return sorted(r["season"] for r in read_laps_parquet(spark, path).select("season").distinct().collect())


def test_seasons_follow_the_last_call(spark, data_dir):
    from lapforge.sources import read_inputs

    calendar, records, samples = read_inputs(spark, f"{data_dir}/sf0.001")
    path = scratch_path(spark, "repeat")
    for season in (2023, 2024, 2023):
        result = season_ingest(spark, calendar, records, samples, output_path=path, seasons=[season])
        assert result.published and published(spark, result.laps_path) == [season]
        assert {r["season"] for r in spark.table("laps").select("season").distinct().collect()} == {season}


def test_later_laps_are_published_by_the_same_call(spark, data_dir):
    from lapforge.sources import read_inputs

    calendar, records, samples = read_inputs(spark, f"{data_dir}/sf0.001")
    path = scratch_path(spark, "later")
    counts = []
    for landed in (records.limit(0), records.where("season = 2023"), records):
        result = season_ingest(spark, calendar, landed, samples, output_path=path)
        counts.append(read_laps_parquet(spark, result.laps_path).count() if result.published else 0)
        assert not result.published or spark.table("laps").count() == counts[-1]
    assert 0 == counts[0] < counts[1] < counts[2]
