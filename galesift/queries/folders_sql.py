"""DuckDB SQL equivalents of the `galesift.queries.folders` queries that do not use an Isolation Forest."""

from galesift.queries.detection_sql import (
    resolve_parks_sql,
    statistical_diagnostics_sql,
)
from galesift.queries.weather_sql import RECORD_REPORT
from galesift.settings import Settings
from galesift.sources.folders import WEATHER_HEADERS


def _parse_number_sql(field: str) -> str:
    trimmed = f"trim({field}, ' ')"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def _parse_timestamp_sql(field: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match(trim({field}, ' '), '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?')
         THEN try_strptime(replace(trim({field}, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END
    """


def _json_number_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc->'{path}')::DOUBLE END"


FILE_LINES = r"""
SELECT folder, file_name, line_no, regexp_replace(line, '\r$', '') AS raw_line,
       [if(starts_with(f, '"'), replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), f)
        FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
FROM (SELECT folder, file_name, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
      FROM (SELECT *, string_split(regexp_replace(file_text, '^\x{FEFF}', ''), chr(10)) AS lines FROM park_files))
"""

FILE_LAYOUTS = f"""
WITH chosen AS (
    SELECT folder, count(*) FILTER (candidate) AS n_candidates, min(file_name) FILTER (candidate) AS file_name
    FROM (SELECT *, ends_with(file_name, '.csv') AND NOT starts_with(file_name, '.')
                    AND NOT regexp_matches(file_name, '{"|".join(Settings().excluded_words)}') AS candidate
          FROM park_files)
    GROUP BY folder
)
SELECT folder, n_candidates, file_name, fields AS header, time_pos,
       [i FOR i IN range(1, len(fields) + 1) IF i <> time_pos AND regexp_matches(fields[i], 'MW|Power')][1] AS power_pos
FROM chosen LEFT JOIN (
    SELECT *, coalesce(list_position(fields, 'TIME'), 1) AS time_pos FROM ({FILE_LINES}) WHERE line_no = 1
) USING (folder, file_name)
"""

PRODUCTION_CATALOG = f"""
SELECT folder,
       CASE WHEN file_name IS NULL THEN 'NO_PRODUCTION_FILE' WHEN power_pos IS NULL THEN 'NO_POWER_COLUMN'
            ELSE 'OK' END AS status,
       n_candidates, file_name, CASE WHEN status = 'OK' THEN header[time_pos] END AS time_column,
       header[power_pos] AS power_column
FROM ({FILE_LAYOUTS})
"""

PRODUCTION_LINES = f"""
SELECT *, row_number() OVER (PARTITION BY folder, ts ORDER BY line_no) AS occurrence
FROM (SELECT folder, file_name, line_no, raw_line, {_parse_timestamp_sql("fields[time_pos]")} AS ts,
             {_parse_number_sql("fields[power_pos]")} AS mw, trim(fields[power_pos], ' ') AS power_text,
             [coalesce(fields[i], '') FOR i IN range(1, len(header) + 1) IF i <> time_pos AND i <> power_pos] AS extras
      FROM ({FILE_LINES}) JOIN ({FILE_LAYOUTS}) USING (folder, file_name)
      WHERE power_pos IS NOT NULL AND line_no > 1 AND trim(raw_line, ' ') <> '')
"""

FOLDER_READINGS = f"SELECT folder, ts, mw, extras FROM ({PRODUCTION_LINES}) WHERE ts IS NOT NULL AND occurrence = 1"

REJECTED_LINES = f"""
SELECT folder, line_no, file_name,
       CASE WHEN ts IS NULL THEN 'BAD_TIME' WHEN occurrence > 1 THEN 'REPEATED_TIME'
            WHEN mw IS NULL AND power_text NOT IN ('', 'NaN') THEN 'BAD_POWER' END AS reason, raw_line
FROM ({PRODUCTION_LINES}) WHERE reason IS NOT NULL
"""

_WEATHER_VALUES = ", ".join(
    _parse_number_sql(f"fields[list_position(header[2:], '{header}') + 1]")
    + f" AS {name}"
    for name, header in WEATHER_HEADERS.items()
)

FOLDER_WEATHER = f"""
WITH lines AS (FROM ({FILE_LINES}) WHERE file_name = 'timeseries_weather.csv')
SELECT folder, {_parse_timestamp_sql("fields[1]")} AS ts, {_WEATHER_VALUES}
FROM lines JOIN (SELECT folder, fields AS header FROM lines WHERE line_no = 1) USING (folder)
WHERE line_no > 1 AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, ts ORDER BY line_no) = 1
"""

_RAW_METADATA = f"""
SELECT folder AS park_id,
       CASE WHEN file_text IS NULL THEN 'MISSING' WHEN json_type(doc) = 'OBJECT' THEN 'OK'
            ELSE 'UNREADABLE' END AS record_state,
       {", ".join(_json_number_sql(f"$.{name}") + f" AS {name}" for name in ("new_rated", "rated", "capacity", "lat"))},
       {_json_number_sql("$.long")} AS lon, {_json_number_sql('$.info[0]."CAPACITY [MW]"')} AS sheet_mw,
       {_json_number_sql('$.info[0]."GPS Lat"')} AS sheet_lat, {_json_number_sql('$.info[0]."GPS Lon"')} AS sheet_lon
FROM (SELECT DISTINCT folder FROM park_files) LEFT JOIN (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS doc
    FROM park_files WHERE file_name = 'park_info.json'
) USING (folder)
"""

FOLDER_METADATA = f"""
SELECT park_id AS folder, record_state, capacity_mw, r.lat, r.lon
FROM ({resolve_parks_sql(_RAW_METADATA)}) r JOIN ({_RAW_METADATA}) USING (park_id)
"""

LOADED_FOLDERS = f"""
WITH archive AS (SELECT count(*) AS n_times FROM ({RECORD_REPORT}) WHERE is_first)
SELECT folder, if(c.status = 'OK' AND n IS NULL, 'EMPTY', c.status) AS status, capacity_mw, lat, lon,
       CASE WHEN c.status <> 'OK' THEN 'NONE' WHEN has_file THEN 'STORED'
            WHEN lat IS NOT NULL AND lon IS NOT NULL AND n_times > 0 THEN 'ARCHIVE' ELSE 'NONE' END AS weather_source,
       coalesce(n, 0) AS n_readings,
       CASE weather_source WHEN 'STORED' THEN coalesce(n_stored, 0) WHEN 'ARCHIVE' THEN n_times ELSE 0 END AS n_weather,
       first_ts, last_ts
FROM ({PRODUCTION_CATALOG}) c JOIN ({FOLDER_METADATA}) USING (folder)
LEFT JOIN (SELECT folder, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM ({FOLDER_READINGS}) GROUP BY ALL)
    USING (folder)
LEFT JOIN (SELECT folder, count(*) AS n_stored FROM ({FOLDER_WEATHER}) GROUP BY ALL) USING (folder)
LEFT JOIN (SELECT folder, true AS has_file FROM park_files WHERE file_name = 'timeseries_weather.csv') USING (folder),
archive
"""

_FOLDER_DIAGNOSTICS = statistical_diagnostics_sql(
    f"SELECT *, folder AS park_id FROM ({FOLDER_READINGS})",
    resolve_parks_sql(_RAW_METADATA),
)

CLEANED_CSV_ROWS = f"""
SELECT folder, ts, file_name[:-5] || '_CLEANED.csv' AS output_name,
       row_number() OVER (PARTITION BY folder ORDER BY ts) AS row_no,
       mw, extras, is_macro_outlier, is_micro_outlier, final_outlier
FROM ({_FOLDER_DIAGNOSTICS}) JOIN ({PRODUCTION_CATALOG}) USING (folder)
"""
