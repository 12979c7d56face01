"""DuckDB SQL equivalents of the `galesift.queries.reporting` queries that have exact results."""

from galesift.queries.detection_sql import (
    HOURLY_WEATHER_RULES,
    PARK_REGISTRY,
    PARK_ROUTES,
    READINGS,
    READINGS_WITH_HOUR_FLAGS,
    STATISTICAL_DIAGNOSTICS,
    WEATHER,
    nan_to_null_sql,
)

OUTLIER_RATE_RANKING = f"""
SELECT park_id, park_name, n_readings, outlier_count, 100e0 * outlier_count / n_readings AS outlier_pct,
       rank() OVER (ORDER BY outlier_count / n_readings DESC) AS fleet_rank
FROM (SELECT park_id, count(*) AS n_readings, count(*) FILTER (final_outlier) AS outlier_count
      FROM ({STATISTICAL_DIAGNOSTICS}) GROUP BY park_id)
LEFT JOIN park_info USING (park_id)
"""

WEEKS_WITH_READINGS = f"""
SELECT park_id, date_trunc('week', ts)::DATE + 6 AS week_end,
       count(*) AS n_readings, count(*) FILTER (final_outlier) AS outlier_count
FROM ({STATISTICAL_DIAGNOSTICS}) GROUP BY ALL
"""

WEEKLY_OUTLIER_COUNTS = f"""
WITH weeks AS ({WEEKS_WITH_READINGS}), calendar AS (
    SELECT park_id, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM weeks GROUP BY park_id
)
SELECT park_id, week_end, coalesce(n_readings, 0) AS n_readings, coalesce(outlier_count, 0) AS outlier_count
FROM calendar LEFT JOIN weeks USING (park_id, week_end)
"""

WORST_WEEK = f"""
SELECT * FROM ({WEEKS_WITH_READINGS})
QUALIFY row_number() OVER (PARTITION BY park_id ORDER BY outlier_count DESC, week_end) = 1
"""

WORST_WEEK_SLICE = f"""
SELECT park_id, ts, week_end, outlier_count AS week_outlier_count, mw,
       CASE WHEN is_macro_outlier THEN 'MACRO' WHEN is_micro_outlier THEN 'MICRO' ELSE 'RAW' END AS series
FROM ({STATISTICAL_DIAGNOSTICS}) JOIN ({WORST_WEEK}) USING (park_id)
WHERE ts BETWEEN (week_end - 7)::TIMESTAMP AND week_end::TIMESTAMP
"""

OUTLIER_EPISODES = f"""
SELECT park_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (is_macro_outlier) AS n_macro, count(*) FILTER (is_micro_outlier) AS n_micro,
       min(mw) AS min_mw, max(mw) AS max_mw
FROM (SELECT *, row_number() OVER (PARTITION BY park_id ORDER BY ts)
                - row_number() OVER (PARTITION BY park_id, final_outlier ORDER BY ts) AS episode
      FROM ({STATISTICAL_DIAGNOSTICS}))
WHERE final_outlier GROUP BY park_id, episode
"""

FLAG_REASONS = f"""
SELECT park_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_readings,
       count(*) FILTER (mw IS NULL) AS n_missing, count(*) FILTER (mw < -0.1e0) AS n_negative,
       count(*) FILTER (mw > capacity_mw * 1.1e0) AS n_over_capacity,
       count(*) FILTER (verdict = 'SPIKE') AS n_spikes, count(*) FILTER (verdict = 'DIP') AS n_dips,
       count(*) FILTER (verdict = 'UNCHECKED') AS n_unchecked, count(*) FILTER (frozen) AS n_frozen,
       count(*) FILTER (final_outlier) AS outlier_count
FROM ({STATISTICAL_DIAGNOSTICS}) GROUP BY ALL
"""

DAILY_ENERGY = f"""
SELECT park_id, hour_ts::DATE AS reading_date, round(sum(raw), 9) AS raw_mwh, round(sum(clean), 9) AS clean_mwh,
       count(raw) AS raw_hours, count(clean) AS clean_hours,
       round(sum(clean), 9) / (count(clean) * max(capacity_mw)) AS capacity_factor
FROM (SELECT park_id, capacity_mw, date_trunc('hour', ts) AS hour_ts, avg(mw) FILTER (isfinite(mw)) AS raw,
             avg(mw) FILTER (isfinite(mw) AND NOT final_outlier) AS clean
      FROM ({STATISTICAL_DIAGNOSTICS}) GROUP BY ALL)
GROUP BY ALL
"""

FLEET_OUTLIER_HOURS = f"""
SELECT hour_ts, count(*) AS n_parks, count(*) FILTER (bad > 0) AS n_parks_flagged, sum(bad)::BIGINT AS outlier_count,
       count(*) FILTER (bad > 0) / count(*) AS flagged_share,
       first(park_id ORDER BY bad / n DESC, park_id) FILTER (bad > 0) AS worst_park_id
FROM (SELECT park_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n, count(*) FILTER (final_outlier) AS bad
      FROM ({STATISTICAL_DIAGNOSTICS}) GROUP BY ALL)
GROUP BY hour_ts
"""

MEASURED_POWER_CURVE = f"""
SELECT park_id, floor(ws * 2) / 2 AS ws_bin, count(*) AS n_hours,
       round(avg(mw), 9) AS mean_mw, round(median(mw), 9) AS median_mw
FROM (SELECT park_id, date_trunc('hour', ts) AS ts, avg(mw) AS mw
      FROM ({STATISTICAL_DIAGNOSTICS}) WHERE isfinite(mw) AND NOT final_outlier GROUP BY ALL)
JOIN ({WEATHER}) USING (park_id, ts)
WHERE isfinite(ws) AND ws >= 0 GROUP BY ALL
"""

FEED_QUALITY = f"""
WITH lines AS (
    SELECT park_id, line_no, ts, {nan_to_null_sql("mw")} AS mw, count(*) AS copies FROM production GROUP BY ALL
), compared AS (
    SELECT *, ts IS NOT NULL AND line_no = min(line_no) OVER same_time AS is_reading,
           mw IS DISTINCT FROM first_value(mw) OVER same_time AS differs,
           ts < max(ts) OVER (PARTITION BY park_id ORDER BY line_no) AS is_late
    FROM lines WINDOW same_time AS (PARTITION BY park_id, ts ORDER BY line_no)
)
SELECT park_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_lines, count(*) - count(ts) AS n_no_time,
       count(DISTINCT ts) AS n_readings, count(ts) - count(DISTINCT ts) AS n_repeated,
       count(DISTINCT ts) FILTER (differs) AS n_conflicts, count(*) FILTER (is_reading AND mw IS NULL) AS n_missing,
       count(*) FILTER (is_reading AND is_late) AS n_late
FROM compared GROUP BY park_id
"""

READING_GAPS = f"""
WITH steps AS (
    SELECT park_id, lag(ts) OVER (PARTITION BY park_id ORDER BY ts) AS gap_start, ts AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM ({READINGS}) QUALIFY gap_start IS NOT NULL
), cadences AS (
    SELECT park_id, first(step ORDER BY n DESC, step) AS cadence
    FROM (SELECT park_id, step, count(*) AS n FROM steps GROUP BY ALL) GROUP BY park_id
)
SELECT park_id, gap_start, gap_end, step / 1e6 AS gap_seconds, cadence / 1e6 AS cadence_seconds,
       (step + cadence - 1) // cadence - 1 AS n_missing
FROM steps JOIN cadences USING (park_id) WHERE step > cadence
"""

CAPACITY_AUDIT = f"""
SELECT park_id, capacity_mw, capacity_source, count(mw) AS n_values,
       count(*) FILTER (mw > capacity_mw * 1.1e0) AS n_over,
       list(mw ORDER BY mw)[(99 * count(mw) + 99) // 100] AS p99_mw, p99_mw / capacity_mw AS p99_ratio
FROM ({PARK_REGISTRY}) LEFT JOIN (SELECT park_id, mw FROM ({READINGS}) WHERE isfinite(mw)) USING (park_id)
GROUP BY park_id, capacity_mw, capacity_source
"""

HYBRID_BLIND_SPOTS = f"""
SELECT park_id, count(*) AS n_readings, count(*) FILTER (NOT hour_checked) AS n_unchecked,
       count(*) FILTER (impossible) AS n_impossible, count(*) FILTER (impossible AND hour_flag) AS n_caught,
       count(*) FILTER (impossible AND NOT hour_checked) AS n_missed_unchecked,
       count(*) FILTER (impossible AND hour_checked AND NOT hour_flag) AS n_missed_checked
FROM (SELECT *, mw < -0.1e0 OR mw > capacity_mw * 1.1e0 AS impossible
      FROM ({READINGS_WITH_HOUR_FLAGS}) JOIN ({PARK_REGISTRY}) USING (park_id))
WHERE park_id IN (SELECT park_id FROM ({PARK_ROUTES}) WHERE route = 'HYBRID' AND status = 'OK')
GROUP BY park_id
"""

CHECKED_VALUES = f"SELECT park_id, ts, mw, x FROM ({STATISTICAL_DIAGNOSTICS}) WHERE NOT is_macro_outlier"


def _rolling_stats_sql(table: str, n_rows: int) -> str:
    return f"""
    SELECT park_id, ts, mw, x, {n_rows} AS window_rows, stddev_samp(x) OVER frame AS std,
           CASE WHEN count(x) OVER frame = {n_rows} THEN avg(x) OVER frame END AS mean
    FROM {table}
    WINDOW frame AS (PARTITION BY park_id ORDER BY ts ROWS BETWEEN {n_rows // 2} PRECEDING AND {n_rows // 2 - 1} FOLLOWING)
    """


BAND_SWEEP = f"""
WITH checked AS MATERIALIZED ({CHECKED_VALUES}), trials AS (
    SELECT * FROM (SELECT DISTINCT park_id FROM production WHERE ts IS NOT NULL),
        unnest([30, 60, 120]) a(window_rows), unnest([3.5e0, 4.5e0, 5e0]) b(sigma), unnest([0.5e0, 1.5e0]) c(buffer_mw)
)
SELECT park_id, window_rows, sigma, buffer_mw, count(mean) AS n_checked,
       count(*) FILTER (mw > mean + sigma * (std + buffer_mw)) AS n_spikes,
       count(*) FILTER (mw < mean - sigma * (std + buffer_mw)) AS n_dips
FROM trials
LEFT JOIN ({" UNION ALL ".join(f"({_rolling_stats_sql('checked', n_rows)})" for n_rows in (30, 60, 120))}) USING (park_id, window_rows)
GROUP BY ALL
"""


def _spike_removal_pass_sql(number: int) -> str:
    return f"""
    pass{number} AS MATERIALIZED (
        SELECT park_id, ts, mw, x, {number} AS round_no,
               CASE WHEN mw > mean + 3.5e0 * (std + 1.5e0) THEN 'SPIKE'
                    WHEN mw < mean - 3.5e0 * (std + 1.5e0) THEN 'DIP' END AS verdict
        FROM ({_rolling_stats_sql(f"(FROM pass{number - 1} WHERE verdict IS NULL)", 60)})
    )"""


ITERATIVE_SPIKES = f"""
WITH pass0 AS (SELECT *, NULL AS verdict FROM ({CHECKED_VALUES})), {",".join(map(_spike_removal_pass_sql, range(1, 11)))}
SELECT park_id, ts, mw, round_no, verdict
FROM ({" UNION ALL ".join(f"FROM pass{number}" for number in range(1, 11))}) WHERE verdict IS NOT NULL
"""


def _trimming_pass_sql(number: int) -> str:
    return f"""
    pass{number} AS MATERIALIZED (
        SELECT park_id, ws_bin, mw, {number} AS step FROM pass{number - 1} WINDOW bin AS (PARTITION BY park_id, ws_bin)
        QUALIFY NOT coalesce(abs(mw - avg(mw) OVER bin) > 3 * stddev_samp(mw) OVER bin + 0.001e0, false)
    )"""


TRIMMED_POWER_CURVE = f"""
WITH pass0 AS MATERIALIZED (SELECT park_id, floor(ws) AS ws_bin, mw, 0 AS step FROM ({HOURLY_WEATHER_RULES})),
{",".join(map(_trimming_pass_sql, range(1, 11)))}, steps AS (
    SELECT park_id, ws_bin, step, count(*) AS n, avg(mw) AS mean, stddev_samp(mw) AS std
    FROM ({" UNION ALL ".join(f"FROM pass{number}" for number in range(11))}) GROUP BY ALL
)
SELECT park_id, ws_bin, max(n) AS n_hours, min(n) AS n_kept, (count(DISTINCT n) - 1)::INT AS n_rounds,
       round(max(mean) FILTER (step = 10), 9) AS mean_mw, round(max(std) FILTER (step = 10), 9) AS std_mw
FROM steps GROUP BY ALL
"""
