"""SQL statements (DuckDB dialect) that state what the lap queries return.

The statements read the landed tables by their names ``event_schedule``,
``lap_timing`` and ``session_weather``. They are written row by row, without
the copy collapsing or salting of the Spark plans, so that the tests can check
the Spark results against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

ENRICHED_LAPS_SQL = Path(__file__).with_name("enriched_laps.sql").read_text()

# The same rules applied to qualifying sessions of the selected weekends.
ENRICHED_QUALIFYING_LAPS_SQL = ENRICHED_LAPS_SQL.replace("session_type = 'R'", "session_type = 'Q'")

# Lap records as the readers present them: DOUBLE NaN as NULL (tested through
# the text form, which Parquet statistics cannot fold away).
SCANNED_LAPS_SQL = """
SELECT l.* REPLACE (
    CASE WHEN CAST(LapNumber AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE LapNumber END AS LapNumber,
    CASE WHEN CAST(Stint AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Stint END AS Stint,
    CASE WHEN CAST(TyreLife AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TyreLife END AS TyreLife,
    CASE WHEN CAST(SpeedI1 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedI1 END AS SpeedI1,
    CASE WHEN CAST(SpeedI2 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedI2 END AS SpeedI2,
    CASE WHEN CAST(SpeedFL AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedFL END AS SpeedFL,
    CASE WHEN CAST(SpeedST AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedST END AS SpeedST,
    CASE WHEN CAST(Position AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Position END AS Position
)
FROM lap_timing l
"""


def enriched_query(select_sql: str) -> str:
    """A statement over ``e``, the enriched race laps."""
    return f"WITH e AS (\n{ENRICHED_LAPS_SQL}\n)\n{select_sql.strip()}\n"


def _enriched_body() -> str:
    """The enriched statement without its final SELECT: its CTEs, then ``s``
    (selected race laps with window results, before the lap-time filter)."""
    return ENRICHED_LAPS_SQL[: ENRICHED_LAPS_SQL.index("tracks AS (")]


def scheduled_query(select_sql: str) -> str:
    """A statement over ``s``: selected race laps before the lap-time filter, with
    ``lt`` (seconds), ``rn`` (row in stint), flags inputs ``fcnt``/``fmed``/``drows``/``dmed``."""
    body = _enriched_body().rstrip().rstrip(",")
    return f"{body}\n{select_sql.strip()}\n"


def scanned_query(select_sql: str) -> str:
    """A statement over ``l``, the lap records with NaN read as NULL."""
    return f"WITH l AS (\n{SCANNED_LAPS_SQL}\n)\n{select_sql.strip()}\n"


def _tracks_cte() -> str:
    from lapforge.lookups import track_names

    rows = ", ".join(f"('{name}', '{track}')" for name, track in track_names().items())
    return f"tracks(name, track_id) AS (VALUES {rows})"


def track_id_sql(column: str) -> str:
    """DuckDB expression of the track id of an event-name column (needs ``tracks``)."""
    return (
        f"coalesce((SELECT t.track_id FROM tracks t WHERE t.name = {column}), "
        f"trim(replace(replace(lower({column}), ' grand prix', ''), ' ', '_'), '_'))"
    )


TRACKS_CTE = _tracks_cte()

TRACK_ID_SQL = f"""
WITH {TRACKS_CTE}
SELECT event_name, {track_id_sql('n.event_name')} AS track_id
FROM (SELECT DISTINCT event_name FROM lap_timing) n
"""

EVENT_NAME_VARIANTS_SQL = f"""
WITH {TRACKS_CTE},
names AS (SELECT event_name AS name FROM lap_timing UNION SELECT EventName FROM event_schedule),
named AS (SELECT name, {track_id_sql('names.name')} AS track_id FROM names),
lap_rows AS (SELECT event_name AS name, count(*) AS n FROM lap_timing GROUP BY 1),
listed AS (SELECT DISTINCT EventName AS name FROM event_schedule)
SELECT named.track_id, list_sort(list(named.name)) AS names,
    CAST(coalesce(sum(lap_rows.n), 0) AS BIGINT) AS lap_rows, count(listed.name) AS in_schedule
FROM named LEFT JOIN lap_rows USING (name) LEFT JOIN listed USING (name)
GROUP BY named.track_id HAVING count(*) >= 2
"""


def _circuits_cte() -> str:
    from lapforge.lookups import CIRCUITS

    rows = ", ".join(f"('{name}', '{track}', {pit}, {km!r})" for name, track, pit, km in CIRCUITS)
    return f"circuits(name, track_id, pit, km) AS (VALUES {rows})"


def _no_nan(column: str) -> str:
    return f"CASE WHEN CAST({column} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {column} END"


SCAN_SCHEDULE_SQL = "SELECT * FROM event_schedule"

SCAN_WEATHER_SQL = f"""
SELECT sample_id, season, event_name, session_type, wx_seq, Time,
    {_no_nan('AirTemp')} AS AirTemp, {_no_nan('Humidity')} AS Humidity,
    {_no_nan('Pressure')} AS Pressure, Rainfall, {_no_nan('TrackTemp')} AS TrackTemp,
    WindDirection, {_no_nan('WindSpeed')} AS WindSpeed
FROM session_weather
"""

CIRCUIT_ENRICH_SQL = f"""
WITH {TRACKS_CTE}, {_circuits_cte()},
w AS (SELECT DISTINCT season, event_name FROM lap_timing
      WHERE session_type = 'R' AND (season, event_name) IN
          (SELECT (season, EventName) FROM event_schedule WHERE EventFormat = 'conventional')),
t AS (SELECT season, event_name, {track_id_sql('w.event_name')} AS track_id FROM w)
SELECT t.season, t.event_name, t.track_id,
    CAST(coalesce((SELECT pit FROM circuits c WHERE c.track_id = t.track_id), 20) AS BIGINT) AS pit_loss_time,
    CAST(coalesce((SELECT km FROM circuits c WHERE c.track_id = t.track_id), 5.0) AS DOUBLE) AS track_length_km
FROM t
"""

DUPLICATE_LAP_RECORDS_SQL = f"""
WITH g AS (
    SELECT lap_seq, count(*) AS copies,
        count(DISTINCT md5(CAST(l AS VARCHAR))) = 1 AS identical,
        arg_min(season, ingested_at) AS season, arg_min(event_name, ingested_at) AS event_name,
        arg_min(session_type, ingested_at) AS session_type, arg_min(Driver, ingested_at) AS Driver,
        arg_min(LapNumber, ingested_at) AS LapNumber
    FROM lap_timing l GROUP BY lap_seq HAVING count(*) > 1)
SELECT lap_seq, copies, identical, season, event_name, session_type, Driver, {_no_nan('LapNumber')} AS LapNumber
FROM g
"""
