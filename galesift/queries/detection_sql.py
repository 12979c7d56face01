"""DuckDB reference queries for the `galesift.queries.detection` jobs that do not use a forest."""


def nan_to_null_sql(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def deduplicate_lines_sql(table: str, *double_cols: str) -> str:
    """Build a query that deduplicates by park and timestamp, keeping the row with the lowest ``line_no``."""
    replacements = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in double_cols
    )
    return f"""
    SELECT * REPLACE ({replacements}) FROM {table} WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY park_id, ts ORDER BY line_no) = 1
    """


def resolve_parks_sql(metadata: str) -> str:
    """Build a query that resolves capacity and coordinates from the top-level and ``sheet_*`` fields of ``metadata``."""
    return f"""
    SELECT park_id,
           coalesce(nullif(new_rated, 0), nullif(rated, 0), nullif(coalesce(capacity, sheet_mw), 0), 10) AS capacity_mw,
           CASE WHEN new_rated <> 0 THEN 'NEW_RATED' WHEN rated <> 0 THEN 'RATED' WHEN capacity <> 0 THEN 'CAPACITY'
                WHEN capacity IS NULL AND sheet_mw <> 0 THEN 'INFO' ELSE 'DEFAULT' END AS capacity_source,
           if(sheet_lat IS NULL, lat, sheet_lat) AS lat, if(sheet_lat IS NULL, lon, sheet_lon) AS lon
    FROM ({metadata})
    """


def statistical_diagnostics_sql(readings: str, parks: str) -> str:
    """Build a query that returns the readings with all of the statistical detector's intermediate values."""
    return f"""
    WITH ruled AS (
        SELECT r.*, capacity_mw, coalesce(mw < -0.1e0 OR mw > capacity_mw * 1.1e0, false) AS is_macro_outlier,
               CASE WHEN isfinite(mw) AND NOT is_macro_outlier THEN mw END AS x
        FROM ({readings}) r JOIN ({parks}) USING (park_id)
    ), framed AS (
        SELECT *,
               CASE WHEN count(x) OVER centred = 60 THEN avg(x) OVER centred END AS roll_mean,
               CASE WHEN count(x) OVER centred = 60 THEN stddev_samp(x) OVER centred END AS roll_std,
               CASE WHEN count(x) OVER behind = 60 THEN stddev_samp(x) OVER behind END AS trail_std
        FROM ruled
        WINDOW series AS (PARTITION BY park_id, is_macro_outlier ORDER BY ts),
               centred AS (series ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING),
               behind AS (series ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
    )
    SELECT *,
           roll_mean - 3.5e0 * (roll_std + 1.5e0) AS band_low, roll_mean + 3.5e0 * (roll_std + 1.5e0) AS band_high,
           CASE WHEN is_macro_outlier THEN NULL WHEN roll_mean IS NULL THEN 'UNCHECKED'
                WHEN mw > band_high THEN 'SPIKE' WHEN mw < band_low THEN 'DIP' ELSE 'INSIDE' END AS verdict,
           coalesce(trail_std < 0.0001e0 AND mw > 0.1e0, false) AS frozen,
           coalesce(verdict IN ('SPIKE', 'DIP'), false) OR frozen AS is_micro_outlier,
           is_macro_outlier OR is_micro_outlier AS final_outlier
    FROM framed
    """


def complete_hours_sql(readings: str, weather: str) -> str:
    return f"""
    SELECT h.*, ws, wd
    FROM (SELECT park_id, date_trunc('hour', ts) AS hour_ts, round(avg(mw), 9) AS mw
          FROM ({readings}) WHERE isfinite(mw) GROUP BY ALL) h
    JOIN ({weather}) w ON w.park_id = h.park_id AND w.ts = h.hour_ts
    WHERE isfinite(ws) AND isfinite(wd)
    """


READINGS = deduplicate_lines_sql("production", "mw")
WEATHER = deduplicate_lines_sql(
    "park_weather", "lat", "lon", "u", "v", "ws", "wd", "temperature"
)

PARK_REGISTRY = resolve_parks_sql(f"""
SELECT park_id, {", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in ("new_rated", "rated", "capacity", "lat", "lon"))},
       {nan_to_null_sql("info[1].capacity_mw")} AS sheet_mw,
       {nan_to_null_sql("info[1].gps_lat")} AS sheet_lat, {nan_to_null_sql("info[1].gps_lon")} AS sheet_lon
FROM park_info FULL JOIN (SELECT DISTINCT park_id FROM production) USING (park_id)
""")


def park_routes_sql(weather: str) -> str:
    return f"""
    WITH seen AS (
        SELECT park_id, year(min(ts))::INT AS data_year, count(w.ts) AS n_common,
               count(*) FILTER (isfinite(mw)) AS n_finite
        FROM ({READINGS}) LEFT JOIN ({weather}) w USING (park_id, ts) GROUP BY park_id
    ), counts AS (
        SELECT park_id, data_year, coalesce(n_common, 0) AS n_common, coalesce(n_finite, 0) AS n_finite,
               coalesce(n_hours, 0) AS n_complete_hours
        FROM ({PARK_REGISTRY}) LEFT JOIN seen USING (park_id)
        LEFT JOIN (SELECT park_id, count(*) AS n_hours FROM ({complete_hours_sql(READINGS, weather)}) GROUP BY ALL)
            USING (park_id)
    )
    SELECT *,
           CASE WHEN data_year = 2023 AND n_common > 24 THEN 'HYBRID'
                WHEN data_year IS NOT NULL THEN 'ISOLATED' END AS route,
           CASE WHEN route IS NULL THEN 'EMPTY' WHEN route = 'HYBRID' AND n_complete_hours < 100 THEN 'ERROR_NO_DATA'
                ELSE 'OK' END AS status,
           status = 'OK' AND (route = 'HYBRID' OR n_finite > 100) AS has_forest
    FROM counts
    """


PARK_ROUTES = park_routes_sql(WEATHER)

PRODUCTION_SERIES = f"""
SELECT park_id, ts, line_no, mw, turbines_on, remark, row_number() OVER (PARTITION BY park_id ORDER BY ts) AS row_no,
       date_trunc('hour', ts) AS hour_ts, hour(ts)::INT AS hour_of_day
FROM ({READINGS})
"""

HOURLY_POWER = f"""
WITH means AS (
    SELECT park_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n,
           round(avg(mw) FILTER (isfinite(mw)), 9) AS mw, round(avg(turbines_on), 9) AS turbines_on
    FROM ({READINGS}) GROUP BY ALL
), clock AS (
    SELECT park_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM means GROUP BY park_id
)
SELECT park_id, hour_ts, coalesce(n, 0) AS n_readings, mw, turbines_on
FROM clock LEFT JOIN means USING (park_id, hour_ts)
"""

READING_RULES = f"""
SELECT park_id, ts, mw, capacity_mw, coalesce(mw < -0.1e0, false) AS negative_power,
       coalesce(mw > capacity_mw * 1.1e0, false) AS over_capacity, negative_power OR over_capacity AS is_macro_outlier
FROM ({READINGS}) JOIN ({PARK_REGISTRY}) USING (park_id)
"""

HOURLY_WEATHER_RULES = f"""
SELECT h.*, mw < -0.1e0 AS negative_power, ws < 3.5e0 AND mw > 0.5e0 AS power_without_wind,
       mw > capacity_mw * 0.3e0 AS high_production
FROM ({complete_hours_sql(READINGS, WEATHER)}) h JOIN ({PARK_REGISTRY}) USING (park_id)
"""

READINGS_WITH_HOUR_FLAGS = f"""
SELECT park_id, ts, r.mw, hour_ts, h.mw IS NOT NULL AS hour_checked,
       coalesce(negative_power OR power_without_wind, false) AS hour_flag
FROM (SELECT *, date_trunc('hour', ts) AS hour_ts FROM ({READINGS})) r
LEFT JOIN ({HOURLY_WEATHER_RULES}) h USING (park_id, hour_ts)
"""

STATISTICAL_DIAGNOSTICS = statistical_diagnostics_sql(READINGS, PARK_REGISTRY)

STATISTICAL_FLAGS = f"""
SELECT park_id, ts, mw, turbines_on, remark, 'ISOLATED_STATISTICAL' AS mode,
       is_macro_outlier, is_micro_outlier, final_outlier
FROM ({STATISTICAL_DIAGNOSTICS})
"""

ROLLING_BAND = f"""
SELECT park_id, ts, mw, round(roll_mean, 9) AS roll_mean, round(roll_std, 9) AS roll_std,
       round(band_low, 9) AS band_low, round(band_high, 9) AS band_high, verdict
FROM ({STATISTICAL_DIAGNOSTICS}) WHERE NOT is_macro_outlier
"""

FROZEN_READINGS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER series AS n, lag(ts, 59) OVER series AS frame_start_ts
    FROM ({STATISTICAL_DIAGNOSTICS}) WHERE NOT is_macro_outlier WINDOW series AS (PARTITION BY park_id ORDER BY ts)
)
SELECT park_id, ts, mw, frame_start_ts, n - max(if(frozen, 0, n)) OVER (PARTITION BY park_id ORDER BY ts) AS streak
FROM numbered QUALIFY frozen
"""
