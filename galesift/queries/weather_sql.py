"""DuckDB SQL equivalents of the `galesift.queries.weather` queries."""

from galesift.queries.detection_sql import (
    PARK_REGISTRY,
    PARK_ROUTES,
    WEATHER,
    nan_to_null_sql,
    park_routes_sql,
)

_GRIDS = ("lat", "lon", "u", "v", "ws", "wd", "temperature")
_VALUES = ", ".join(_GRIDS)

CHECKED_RECORDS = f"""
WITH flat AS (
    SELECT source_file, entry_pos, {", ".join(f"flatten({name}) AS {name}" for name in _GRIDS)},
           CASE WHEN regexp_full_match(hour_key, '[0-9]{{10}}') THEN try_strptime(hour_key, '%d%m%y%H%M') END AS ts
    FROM nwp_archive
), judged AS (
    SELECT *, CASE
        WHEN NOT starts_with(source_file, 'ecmwf_') THEN 'IGNORED_FILE'
        WHEN ts IS NULL THEN 'BAD_KEY'
        WHEN lat IS NULL OR lon IS NULL OR ((u IS NULL OR v IS NULL) AND (ws IS NULL OR wd IS NULL)) THEN 'MISSING_GRID'
        WHEN list_unique([{", ".join(f"len({name})" for name in _GRIDS)}]) > 1 THEN 'SIZE_MISMATCH'
        WHEN len([1 FOR i IN range(1, len(lat) + 1) IF isfinite(lat[i]) AND isfinite(lon[i])]) = 0 THEN 'NO_COORDINATES'
        ELSE 'OK' END AS status
    FROM flat
)
SELECT *, CASE WHEN status = 'OK' THEN len(lat) END AS n_cells,
       status = 'OK' AND row_number() OVER (PARTITION BY ts, status ORDER BY source_file, entry_pos) = 1 AS is_first
FROM judged
"""

RECORD_REPORT = f"SELECT source_file, entry_pos, ts, status, n_cells, is_first FROM ({CHECKED_RECORDS})"


def _grid_cells_sql(predicate: str) -> str:
    return f"""
    SELECT source_file, entry_pos, cell_pos, ts, lat, lon, u, v, if(has_ws, ws, sqrt(u * u + v * v)) AS ws,
           if(has_wd, wd, (270 - degrees(atan2(v + 0e0, u + 0e0))) % 360) AS wd, temperature
    FROM (SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in _GRIDS)})
          FROM (SELECT source_file, entry_pos, ts, unnest(range(n_cells)) AS cell_pos,
                       ws IS NOT NULL AS has_ws, wd IS NOT NULL AS has_wd,
                       {", ".join(f"unnest({name}) AS {name}" for name in _GRIDS)}
                FROM ({CHECKED_RECORDS}) WHERE {predicate}))
    """


GRID_CELLS = _grid_cells_sql("status = 'OK'")

NEAREST_CELLS = f"""
WITH cells AS MATERIALIZED ({_grid_cells_sql("is_first")}), best AS (
    SELECT park_id, ts,
           min({{'away': sqrt((c.lat - p.lat) ** 2 + (c.lon - p.lon) ** 2), 'cell_pos': cell_pos}}) AS choice
    FROM cells c, ({PARK_REGISTRY}) p
    WHERE isfinite(c.lat) AND isfinite(c.lon) AND p.lat IS NOT NULL AND p.lon IS NOT NULL GROUP BY ALL
)
SELECT park_id, choice.away AS distance_deg, cells.*
FROM best JOIN cells ON cells.ts = best.ts AND cells.cell_pos = choice.cell_pos
"""

EXTRACTED_WEATHER = f"SELECT park_id, ts, {_VALUES} FROM ({NEAREST_CELLS})"

ASSIGNED_CELLS = f"""
SELECT park_id, lat AS cell_lat, lon AS cell_lon, distance_deg,
       count(*) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({NEAREST_CELLS}) GROUP BY ALL
"""

FILLED_WEATHER = f"""
SELECT park_id, ts, {_VALUES}, 'STORED' AS origin FROM ({WEATHER})
UNION ALL
SELECT *, 'ARCHIVE' FROM ({EXTRACTED_WEATHER}) WHERE park_id NOT IN (SELECT park_id FROM park_weather)
"""

ROUTE_CHANGES = f"""
WITH filled AS MATERIALIZED ({FILLED_WEATHER})
SELECT park_id,
       CASE WHEN park_id IN (SELECT park_id FROM park_weather) THEN 'STORED'
            WHEN park_id IN (SELECT park_id FROM filled) THEN 'ARCHIVE' ELSE 'NONE' END AS weather_origin,
       b.route AS route_before, b.status AS status_before, a.route AS route_after, a.status AS status_after,
       a.n_common AS n_common_after, a.n_complete_hours AS n_complete_hours_after
FROM ({PARK_ROUTES}) b JOIN ({park_routes_sql("FROM filled")}) a USING (park_id)
"""

WEATHER_DRIFT = f"""
WITH stored AS ({WEATHER}), paired AS (
    SELECT park_id, s.line_no IS NULL AS archive_only, round(a.ws, 9) AS new_ws, s.ws AS old_ws,
           isfinite(a.ws) AND isfinite(a.wd) AND isfinite(s.ws) AND isfinite(s.wd) AS compared,
           CASE WHEN compared THEN 180 - abs(abs(a.wd - s.wd) % 360 - 180) END AS angle
    FROM ({EXTRACTED_WEATHER}) a LEFT JOIN stored s USING (park_id, ts)
    WHERE park_id IN (SELECT park_id FROM stored)
)
SELECT park_id, count(*) FILTER (archive_only) AS n_archive_only, count(*) FILTER (compared) AS n_compared,
       round(avg(abs(new_ws - old_ws)) FILTER (compared), 9) AS ws_mean_abs_diff,
       round(avg(angle), 9) AS wd_mean_abs_diff,
       count(*) FILTER (compared AND (new_ws < 3.5e0) <> (old_ws < 3.5e0)) AS n_cut_in_flips
FROM paired GROUP BY park_id
"""

RUN_SPREAD = f"""
SELECT ts, lat, lon, count(*) AS n_values, first(ws ORDER BY source_file, entry_pos, cell_pos) AS first_ws,
       min(ws) AS min_ws, max(ws) AS max_ws, avg(ws) AS mean_ws,
       round(min(ws), 9) < 3.5e0 AND round(max(ws), 9) >= 3.5e0 AS straddles_cut_in
FROM ({GRID_CELLS}) WHERE isfinite(lat) AND isfinite(lon) AND isfinite(ws)
GROUP BY ts, lat, lon HAVING count(*) > 1
"""
