"""DuckDB batch queries for the final `galesift.queries.streams` tables that do not use an Isolation Forest."""

from galesift.queries.detection_sql import (
    HOURLY_WEATHER_RULES,
    PARK_REGISTRY,
    READINGS,
    STATISTICAL_FLAGS,
    statistical_diagnostics_sql,
)
from galesift.queries.folders_sql import CLEANED_CSV_ROWS, PRODUCTION_CATALOG
from galesift.queries.weather_sql import NEAREST_CELLS

READINGS_WITH_LATENESS = f"""
SELECT park_id, ts, line_no, mw, turbines_on, remark,
       (epoch_us(max(ts) OVER (PARTITION BY park_id ORDER BY line_no)) - epoch_us(ts)) / 1e6 AS late_seconds
FROM ({READINGS})
"""

RULE_ALERTS = f"""
SELECT park_id, ts, mw, capacity_mw,
       CASE WHEN mw < -0.1e0 THEN 'NEGATIVE' WHEN mw > capacity_mw * 1.1e0 THEN 'OVER_CAPACITY' END AS reason
FROM ({READINGS}) JOIN ({PARK_REGISTRY}) USING (park_id) WHERE reason IS NOT NULL
"""

FROZEN_ALERTS = f"""
SELECT park_id, ts, mw, lag(ts, 59) OVER feed AS since_ts
FROM ({statistical_diagnostics_sql(f"FROM ({READINGS_WITH_LATENESS}) WHERE late_seconds = 0", PARK_REGISTRY)})
WHERE NOT is_macro_outlier WINDOW feed AS (PARTITION BY park_id ORDER BY line_no)
QUALIFY frozen AND NOT lag(frozen) OVER feed
"""

HOURS_WITH_READINGS = f"""
SELECT park_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n_readings, count(*) FILTER (isfinite(mw)) AS n_values,
       round(avg(mw) FILTER (isfinite(mw)), 9) AS mw
FROM ({READINGS}) GROUP BY ALL
"""

RULE_VIOLATION_HOURS = f"""
SELECT * EXCLUDE (high_production) FROM ({HOURLY_WEATHER_RULES}) WHERE negative_power OR power_without_wind
"""

CURRENT_FLAGS = (
    f"SELECT * EXCLUDE (turbines_on, remark, mode) FROM ({STATISTICAL_FLAGS})"
)

WIND_WITH_SOURCE = f"SELECT park_id, ts, source_file, ws, wd FROM ({NEAREST_CELLS})"

FOLDER_REGISTRY = f"""
SELECT folder, if(status = 'OK' AND count(ts) = 0, 'EMPTY', status) AS status, year(min(ts))::INT AS data_year,
       count(ts) AS n_readings, count(*) FILTER (final_outlier) AS outlier_count,
       100e0 * count(*) FILTER (final_outlier) / nullif(count(ts), 0) AS outlier_pct
FROM ({PRODUCTION_CATALOG}) c LEFT JOIN ({CLEANED_CSV_ROWS}) USING (folder) GROUP BY folder, c.status
"""
