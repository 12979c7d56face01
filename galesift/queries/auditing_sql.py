"""DuckDB reference queries for `galesift.queries.auditing`."""

from galesift.queries.detection_sql import (
    FROZEN_READINGS,
    HOURLY_POWER,
    PARK_REGISTRY,
    STATISTICAL_DIAGNOSTICS,
    WEATHER,
    complete_hours_sql,
    deduplicate_lines_sql,
    statistical_diagnostics_sql,
)
from galesift.queries.reporting_sql import MEASURED_POWER_CURVE

_SCADA_PARKS = f"""
SELECT park_id, coalesce(capacity_mw, 10) AS capacity_mw
FROM (SELECT DISTINCT park_id FROM scada_feed) LEFT JOIN ({PARK_REGISTRY}) USING (park_id)
"""
_SCADA_EVIDENCE = statistical_diagnostics_sql(
    deduplicate_lines_sql("scada_feed", "mw"), _SCADA_PARKS
)


def _accepted_hours_sql(diagnostics: str) -> str:
    return f"""
    SELECT park_id, date_trunc('hour', ts) AS hour_ts, avg(mw) AS mw
    FROM ({diagnostics}) WHERE isfinite(mw) AND NOT final_outlier GROUP BY ALL
    """


def _clock_offsets_sql(meter: str, diagnostics: str) -> str:
    return f"""
    WITH power AS (
        SELECT park_id, date_trunc('hour', ts) AS ts, round(avg(mw), 9) AS mw
        FROM ({diagnostics}) WHERE isfinite(mw) AND NOT is_macro_outlier GROUP BY ALL
    ), wind AS (
        SELECT park_id, ts + to_hours(shift) AS ts, ws, shift::INT AS offset_hours
        FROM ({WEATHER}), range(-12, 13) shifts(shift) WHERE isfinite(ws)
    ), fits AS (
        SELECT park_id, offset_hours, count(*) AS n_hours, round(corr(mw, ws), 9) AS correlation
        FROM power JOIN wind USING (park_id, ts) GROUP BY ALL
    )
    SELECT park_id, '{meter}' AS meter, offset_hours, n_hours, correlation,
           max(correlation) FILTER (offset_hours = 0) OVER (PARTITION BY park_id) AS unshifted_correlation,
           coalesce(1 - correlation ** 2 < 0.75e0 * (1 - unshifted_correlation ** 2), false) AS is_offset
    FROM fits WHERE n_hours > 24 AND isfinite(correlation)
    QUALIFY row_number() OVER (PARTITION BY park_id ORDER BY correlation DESC, abs(offset_hours), offset_hours) = 1
    """


CLOCK_OFFSETS = f"""
({_clock_offsets_sql("PRODUCTION", STATISTICAL_DIAGNOSTICS)}) UNION ALL ({_clock_offsets_sql("SCADA", _SCADA_EVIDENCE)})
"""

FROZEN_PLATEAUS = f"""
SELECT park_id, min(frame_start_ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_flagged, arg_min(mw, ts) AS mw,
       capacity_mw, arg_min(mw, ts) >= capacity_mw * 0.97e0 AS at_rated_power
FROM (SELECT *, row_number() OVER (PARTITION BY park_id ORDER BY ts) - streak AS run FROM ({FROZEN_READINGS}))
JOIN ({PARK_REGISTRY}) USING (park_id) GROUP BY park_id, capacity_mw, run
"""

BAND_SENSITIVITY = f"""
WITH trials AS (
    SELECT park_id, capacity_mw, sigma, (60 * roll_mean - mw) / 59 AS level,
           (59 / 60 / sigma) ** 2 - 1 / 60 AS a, -3 * 59 / 60 / sigma AS b,
           2.25 - greatest(roll_std ** 2 - (mw - level) ** 2 / 60, 0) AS c,
           (sqrt(b * b - 4 * a * c) - b) / (2 * a) AS jump
    FROM ({STATISTICAL_DIAGNOSTICS}), unnest([3.5e0, 4.5e0, 5e0]) sigmas(sigma) WHERE roll_mean IS NOT NULL
)
SELECT park_id, sigma, count(*) AS n_checked,
       count(*) FILTER (level - jump < -0.1e0 AND level + jump > capacity_mw * 1.1e0) AS n_blind,
       round(min(jump), 3) AS least_jump_mw
FROM trials GROUP BY ALL
"""

STANDSTILL_LOSSES = f"""
SELECT park_id, date_trunc('month', hour_ts)::DATE AS month_start, count(*) AS n_windy_hours,
       count(*) FILTER (mw <= 0.5e0) AS n_idle_hours, round(sum(if(mw <= 0.5e0, usual, 0)), 9) AS lost_mwh
FROM (SELECT *, median(mw) FILTER (mw > 0.5e0) OVER bin AS usual, count(*) FILTER (mw > 0.5e0) OVER bin AS n_running
      FROM ({complete_hours_sql(f"FROM ({STATISTICAL_DIAGNOSTICS}) WHERE NOT is_macro_outlier", WEATHER)})
      WHERE NOT (ws < 3.5e0 AND mw > 0.5e0) WINDOW bin AS (PARTITION BY park_id, floor(ws)))
JOIN ({PARK_REGISTRY}) USING (park_id) WHERE usual > capacity_mw * 0.3e0 AND n_running >= 3 GROUP BY ALL
"""

LOAD_AGAINST_NEIGHBOURS = f"""
WITH loads AS MATERIALIZED (
    SELECT park_id, hour_ts, round(mw, 9) / capacity_mw AS load_factor, lat, lon
    FROM ({_accepted_hours_sql(STATISTICAL_DIAGNOSTICS)}) JOIN ({PARK_REGISTRY}) USING (park_id)
    WHERE isfinite(lat) AND isfinite(lon) AND isfinite(capacity_mw) AND capacity_mw > 0
), sites AS (SELECT DISTINCT park_id, lat, lon FROM loads), nearest AS (
    SELECT a.park_id, b.park_id AS neighbour_id FROM sites a JOIN sites b ON a.park_id <> b.park_id
    QUALIFY row_number() OVER (
        PARTITION BY a.park_id ORDER BY round(sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2), 9), b.park_id) <= 10
)
SELECT own.park_id, own.hour_ts, own.load_factor, count(other.load_factor) AS n_neighbours,
       if(n_neighbours >= 3, median(other.load_factor), NULL) AS neighbour_load,
       CASE WHEN neighbour_load IS NULL THEN 'UNCHECKED' WHEN own.load_factor - neighbour_load < -0.3e0 THEN 'LOW'
            WHEN own.load_factor - neighbour_load > 0.3e0 THEN 'HIGH' ELSE 'OK' END AS verdict
FROM loads own LEFT JOIN nearest ON nearest.park_id = own.park_id
LEFT JOIN loads other ON other.park_id = neighbour_id AND other.hour_ts = own.hour_ts
GROUP BY own.park_id, own.hour_ts, own.load_factor
"""

REPAIRED_HOURS = f"""
WITH second_meter AS (
    SELECT park_id, hour_ts - to_hours(if(is_offset, offset_hours, 0)) AS hour_ts, mw
    FROM ({_accepted_hours_sql(_SCADA_EVIDENCE)}) LEFT JOIN ({_clock_offsets_sql("SCADA", _SCADA_EVIDENCE)}) USING (park_id)
), from_curve AS (
    SELECT w.park_id, ts AS hour_ts, median_mw FROM ({WEATHER}) w
    JOIN ({MEASURED_POWER_CURVE}) c ON c.park_id = w.park_id AND ws_bin = floor(ws * 2) / 2 AND n_hours >= 5
), measured AS (
    SELECT park_id, hour_ts, h.mw AS raw_mw, m.mw AS meter_mw, s.mw AS scada_mw, median_mw, epoch(hour_ts) / 3600 AS n,
           if(coalesce(m.mw, s.mw) IS NULL, NULL, {{'n': n, 'mw': coalesce(m.mw, s.mw)}}) AS point
    FROM ({HOURLY_POWER}) h LEFT JOIN ({_accepted_hours_sql(STATISTICAL_DIAGNOSTICS)}) m USING (park_id, hour_ts)
    LEFT JOIN second_meter s USING (park_id, hour_ts) LEFT JOIN from_curve USING (park_id, hour_ts)
), bridged AS (
    SELECT *, max(point) OVER (PARTITION BY park_id ORDER BY n) AS a,
           min(point) OVER (PARTITION BY park_id ORDER BY n DESC) AS b
    FROM measured
)
SELECT park_id, hour_ts, raw_mw, round(coalesce(meter_mw, scada_mw, line_mw, median_mw), 9) AS mw,
       CASE WHEN meter_mw IS NOT NULL THEN 'METER' WHEN scada_mw IS NOT NULL THEN 'SCADA'
            WHEN line_mw IS NOT NULL THEN 'INTERPOLATED' WHEN median_mw IS NOT NULL THEN 'CURVE'
            ELSE 'NONE' END AS source
FROM (SELECT *, if(b.n - a.n BETWEEN 2 AND 4, a.mw + (b.mw - a.mw) * (n - a.n) / (b.n - a.n), NULL) AS line_mw
      FROM bridged)
"""
