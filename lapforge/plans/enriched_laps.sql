-- Enriched race laps, stated row by row over the landed tables
-- event_schedule, lap_timing and session_weather (DuckDB dialect). NaN is
-- recognised through its text form: DuckDB folds isnan() away when Parquet
-- statistics leave NaN out.
WITH weekends AS (
    SELECT DISTINCT season, EventName AS event_name
    FROM event_schedule
    WHERE EventFormat = 'conventional'
),
raw AS (
    SELECT l.* REPLACE (
        CASE WHEN CAST(LapNumber AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE LapNumber END AS LapNumber,
        CASE WHEN CAST(Stint AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Stint END AS Stint,
        CASE WHEN CAST(TyreLife AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TyreLife END AS TyreLife,
        CASE WHEN CAST(SpeedI1 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedI1 END AS SpeedI1,
        CASE WHEN CAST(SpeedI2 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedI2 END AS SpeedI2,
        CASE WHEN CAST(SpeedFL AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedFL END AS SpeedFL,
        CASE WHEN CAST(SpeedST AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE SpeedST END AS SpeedST,
        CASE WHEN CAST(Position AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Position END AS Position
    ),
    -- Copies of a record tie in lap order; number them so every window below
    -- walks them in the same order.
    row_number() OVER (PARTITION BY l.lap_seq) AS copy_no
    FROM lap_timing l
    WHERE l.session_type = 'R'
      AND (l.season, l.event_name) IN (SELECT (season, event_name) FROM weekends)
),
bad AS (
    SELECT DISTINCT season, event_name, session_type
    FROM raw
    WHERE (LapNumber IS NOT NULL AND (LapNumber <> floor(LapNumber)
                                      OR LapNumber < -2147483648 OR LapNumber > 2147483647))
       OR (Stint IS NOT NULL AND (Stint <> floor(Stint)
                                  OR Stint < -2147483648 OR Stint > 2147483647))
),
s AS (
    SELECT r.*,
        r.LapTime / 1e9 AS lt,
        row_number() OVER (
            PARTITION BY season, event_name, session_type, Driver, Stint
            ORDER BY LapNumber ASC NULLS LAST, lap_seq, copy_no) AS rn,
        count(*) OVER (PARTITION BY season, event_name, session_type, Driver) AS drows,
        median(r.LapTime / 1e9) OVER (PARTITION BY season, event_name, session_type, Driver) AS dmed,
        count(r.LapTime) OVER (
            PARTITION BY season, event_name, session_type, Driver
            ORDER BY LapNumber ASC NULLS LAST, lap_seq, copy_no
            ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS fcnt,
        median(r.LapTime / 1e9) OVER (
            PARTITION BY season, event_name, session_type, Driver
            ORDER BY LapNumber ASC NULLS LAST, lap_seq, copy_no
            ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS fmed
    FROM raw r
    WHERE (season, event_name, session_type) NOT IN (SELECT (season, event_name, session_type) FROM bad)
),
wx AS (
    SELECT DISTINCT ON (sample_id)
        season, event_name, session_type, wx_seq, Time,
        CASE WHEN CAST(AirTemp AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AirTemp END AS AirTemp,
        CASE WHEN CAST(TrackTemp AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE TrackTemp END AS TrackTemp,
        CASE WHEN CAST(Humidity AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Humidity END AS Humidity,
        CASE WHEN CAST(WindSpeed AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE WindSpeed END AS WindSpeed,
        Rainfall
    FROM session_weather
    WHERE session_type = 'R'
),
clock AS (
    SELECT DISTINCT season, event_name, session_type, Time FROM s
),
pick AS (
    SELECT c.season, c.event_name, c.session_type, c.Time,
        coalesce(max(w.wx_seq) FILTER (WHERE w.Time <= c.Time), min(w.wx_seq)) AS wx_seq
    FROM clock c
    JOIN wx w ON w.season = c.season AND w.event_name = c.event_name
             AND w.session_type = c.session_type
    GROUP BY c.season, c.event_name, c.session_type, c.Time
),
lapwx AS (
    SELECT s.*, w.AirTemp, w.TrackTemp, w.Humidity, w.WindSpeed, w.Rainfall
    FROM s
    LEFT JOIN pick p ON p.season = s.season AND p.event_name = s.event_name
        AND p.session_type = s.session_type AND p.Time IS NOT DISTINCT FROM s.Time
    LEFT JOIN wx w ON w.season = s.season AND w.event_name = s.event_name
        AND w.session_type = s.session_type AND w.wx_seq = p.wx_seq
),
tracks AS (
    SELECT * FROM (VALUES
        ('Bahrain Grand Prix', 'bahrain', 22, 5.412),
        ('Saudi Arabian Grand Prix', 'saudi_arabia', 24, 6.174),
        ('Australian Grand Prix', 'australia', 23, 5.278),
        ('Japanese Grand Prix', 'japan', 19, 5.807),
        ('Chinese Grand Prix', 'china', 22, 5.451),
        ('Miami Grand Prix', 'miami', 18, 5.410),
        ('Monaco Grand Prix', 'monaco', 16, 3.337),
        ('Spanish Grand Prix', 'spain', 21, 4.655),
        ('Canadian Grand Prix', 'canada', 15, 4.361),
        ('Austrian Grand Prix', 'austria', 18, 4.318),
        ('British Grand Prix', 'great_britain', 20, 5.891),
        ('Hungarian Grand Prix', 'hungary', 19, 4.381),
        ('Belgian Grand Prix', 'belgium', 17, 7.004),
        ('Dutch Grand Prix', 'netherlands', 20, 4.259),
        ('Italian Grand Prix', 'italy', 19, 5.793),
        ('Singapore Grand Prix', 'singapore', 22, 5.063),
        ('United States Grand Prix', 'united_states', 20, 5.513),
        ('Mexican Grand Prix', 'mexico', 18, 4.304),
        ('Brazilian Grand Prix', 'brazil', 19, 4.309),
        ('Las Vegas Grand Prix', 'las_vegas', 14, 6.120),
        ('Qatar Grand Prix', 'qatar', 18, 5.419),
        ('Abu Dhabi Grand Prix', 'abu_dhabi', 20, 5.554)
    ) t(name, track_id, pit_loss, len_km)
),
named AS (
    SELECT l.*,
        coalesce(
            (SELECT t.track_id FROM tracks t WHERE t.name = l.event_name),
            trim(replace(replace(lower(l.event_name), ' grand prix', ''), ' ', '_'), '_')
        ) AS tid
    FROM lapwx l
)
SELECT
    n.lap_seq, n.season, n.event_name, n.session_type, n.Driver, n.DriverNumber, n.Team,
    CAST(n.LapNumber AS INTEGER) AS LapNumber, CAST(n.Stint AS INTEGER) AS Stint,
    n.Compound, n.TyreLife, n.FreshTyre,
    n.LapTime / 1e9 AS LapTime, n.Sector1Time / 1e9 AS Sector1Time,
    n.Sector2Time / 1e9 AS Sector2Time, n.Sector3Time / 1e9 AS Sector3Time,
    n.Time / 1e9 AS Time,
    n.LapStartTime, n.LapStartDate, n.PitInTime, n.PitOutTime,
    n.SpeedI1, n.SpeedI2, n.SpeedFL, n.SpeedST, n.Position, n.TrackStatus,
    n.IsPersonalBest, n.Deleted, n.DeletedReason, n.ingested_at,
    n.tid AS track_id,
    CASE n.Compound WHEN 'SOFT' THEN 'soft' WHEN 'MEDIUM' THEN 'medium' WHEN 'HARD' THEN 'hard'
        WHEN 'INTERMEDIATE' THEN 'intermediate' WHEN 'WET' THEN 'wet' WHEN 'UNKNOWN' THEN 'unknown'
        ELSE 'unknown' END AS compound_normalized,
    CASE WHEN n.Driver IS NOT NULL AND n.Stint IS NOT NULL THEN CAST(n.rn AS BIGINT) END AS stint_lap,
    CAST(coalesce(t.pit_loss, 20) AS BIGINT) AS pit_loss_time,
    CAST(coalesce(t.len_km, 5.0) AS DOUBLE) AS track_length_km,
    CAST(greatest(10.0, 100.0 - 2.0 * CASE WHEN n.Driver IS NOT NULL AND n.Stint IS NOT NULL
                                           THEN n.rn END) AS DOUBLE) AS fuel_estimate,
    coalesce(n.Driver IS NOT NULL AND n.fcnt = 5 AND n.lt > n.fmed * CAST(1.2 AS DOUBLE), false) AS is_safety_car,
    coalesce(n.Driver IS NOT NULL AND n.drows >= 5 AND n.lt > n.dmed * CAST(2.0 AS DOUBLE), false) AS is_outlier,
    n.AirTemp, n.TrackTemp, n.Humidity, n.WindSpeed, n.Rainfall
FROM named n
LEFT JOIN tracks t ON t.track_id = n.tid
WHERE n.lt > 30 AND n.lt < 300
