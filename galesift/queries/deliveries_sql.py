"""DuckDB reference queries for `galesift.queries.deliveries`."""

from galesift.queries.detection_sql import (
    PARK_REGISTRY,
    READINGS,
    STATISTICAL_DIAGNOSTICS,
    deduplicate_lines_sql,
    statistical_diagnostics_sql,
)

MERGED_READINGS = f"""
SELECT park_id, ts, mw, turbines_on, remark, 'STORED' AS origin FROM ({READINGS})
UNION ALL
SELECT park_id, ts, mw, turbines_on, remark, 'DELTA'
FROM ({deduplicate_lines_sql("production_delta", "mw")}) ANTI JOIN production USING (park_id, ts)
"""

MERGED_EVIDENCE = statistical_diagnostics_sql(
    MERGED_READINGS,
    f"""
SELECT park_id, coalesce(capacity_mw, 10) AS capacity_mw
FROM ({PARK_REGISTRY}) FULL JOIN (SELECT DISTINCT park_id FROM production_delta) USING (park_id)
""",
)

RECLEANED_PARKS = f"""
SELECT park_id, CASE n_new WHEN 0 THEN 'UNCHANGED' WHEN n_readings THEN 'INSERTED' ELSE 'UPDATED' END AS action,
       n_new, n_readings, n_macro, n_micro, 100e0 * (n_macro + n_micro) / n_readings AS outlier_pct
FROM (SELECT park_id, count(*) FILTER (origin = 'DELTA') AS n_new, count(*) AS n_readings,
             count(*) FILTER (is_macro_outlier) AS n_macro, count(*) FILTER (is_micro_outlier) AS n_micro
      FROM ({MERGED_EVIDENCE}) GROUP BY park_id)
"""

_LABEL = "CASE WHEN is_macro_outlier THEN 'MACRO' WHEN is_micro_outlier THEN 'MICRO' ELSE 'NONE' END"

REVISED_FLAGS = f"""
SELECT park_id, ts, mw, old_label, new_label,
       CASE WHEN old_label IS NULL THEN 'ADDED' WHEN new_label = 'NONE' THEN 'CLEARED' ELSE 'RAISED' END AS revision
FROM (SELECT park_id, ts, mw, {_LABEL} AS new_label FROM ({MERGED_EVIDENCE}))
LEFT JOIN (SELECT park_id, ts, {_LABEL} AS old_label FROM ({STATISTICAL_DIAGNOSTICS})) USING (park_id, ts)
WHERE coalesce(old_label, 'NONE') <> new_label
"""
