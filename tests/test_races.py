"""Race results, safety-car periods and undercuts on small races made up for the tests,
and the order of the reports' rows."""

from builders import laps, schedule

from lapforge.plans import races, reports
from lapforge.plans.enrich import enriched_from_folder

CAL = [(2024, "Monaco Grand Prix", "conventional"), (2024, "Qatar Grand Prix", "conventional")]


def race(driver, clocks, stints=None, event="Monaco Grand Prix", compounds=None, **more):
    """One lap record per clock; ``stints`` and ``compounds`` per lap."""
    return [
        {
            "Driver": driver, "event_name": event, "LapNumber": float(n), "Time": t, "LapTime": 90.0,
            "Stint": float(stints[n - 1]) if stints else 1.0, "Compound": compounds[n - 1] if compounds else "SOFT",
            "TrackStatus": "1", **{k: v[n - 1] for k, v in more.items()},
        }
        for n, t in enumerate(clocks, 1)
    ]


def test_order_with_ties_and_lapped_cars(spark):
    rows = race("A", [90, 180, 270], [1, 2, 3], compounds=["SOFT", "HARD", "HARD"])
    rows += race("B", [91, 181, 270]) + race("C", [92, 182, 275]) + race("D", [80, 170]) + race("E", [95, None, None])
    # Another race, spoiled by half a lap.
    rows += race("A", [90, 180], event="Qatar Grand Prix") + [{"event_name": "Qatar Grand Prix", "LapNumber": 1.5}]
    selected = races.valid_race_laps(laps(spark, rows), schedule(spark, CAL))
    found = {r.Driver: (r.place, r.laps, r.laps_down, r.gap, r.stops, r.strategy) for r in races.race_classification(selected).collect()}
    assert found == {
        "A": (1, 3, 0, 0.0, 2, "soft-hard-hard"),
        "B": (1, 3, 0, 0.0, 0, "soft"),
        "C": (3, 3, 0, 5.0, 0, "soft"),
        "D": (4, 2, 1, None, 0, "soft"),
        "E": (5, 1, 2, None, 0, "soft"),
    }


def test_periods_end_where_the_track_is_clear(spark):
    status = ["1", "4", "16", None, "26", "1", "6"]
    rows = race("A", range(90, 720, 90), [1, 1, 2, 2, 2, 2, 2], TrackStatus=status)
    rows += race("B", range(91, 721, 90), TrackStatus=["1"] * 7)
    found = races.safety_car_periods(races.valid_race_laps(laps(spark, rows), schedule(spark, CAL))).orderBy("period")
    assert [tuple(r)[2:] for r in found.collect()] == [(1, 2, 3, False, 4, 0, 1), (2, 5, 5, True, 2, 0, 0), (3, 7, 7, True, 2, 0, 0)]


def test_undercut_needs_a_rival_who_answers(spark):
    late, early = [1, 1, 1, 1, 2, 2], [1, 1, 1, 2, 2, 2]
    # B and C end lap 2 together ahead of D, who stops first; B comes first by code.
    rows = race("D", [93, 183, 273, 383, 470, 560], early) + race("B", [91, 181, 271, 361, 475, 565], late)
    rows += race("C", [91, 181, 272, 362, 452, 542])
    found = races.undercut_outcomes(races.valid_race_laps(laps(spark, rows), schedule(spark, CAL))).collect()
    assert [tuple(r)[2:] for r in found] == [("D", 4, "B", 5, 2.0, -5.0, True)]


def test_reports_come_in_order(spark, data_dir):
    enriched = enriched_from_folder(spark, f"{data_dir}/sf0.01", lap_columns=())
    summary = [(-r.season, r.event_name) for r in reports.race_summary(enriched).collect()]
    compounds = [(-r["count"], r.compound_normalized) for r in reports.compound_distribution(enriched).collect()]
    seasons = [-r.season for r in reports.season_breakdown(enriched).collect()]
    for keys in (summary, compounds, seasons):
        assert len(keys) > 1 and keys == sorted(keys)
