"""DuckDB reference queries for the foreign key jobs."""

from setwright.plans.profiling_sql import EXPORT_CELLS, overlap_ctes

_REFERENCES = f"""{EXPORT_CELLS}, declared AS (
    SELECT DISTINCT table_name || '.' || entry.column_name AS dependent, entry.referenced
    FROM (SELECT table_name, unnest(declared_keys) AS entry FROM tables)
    WHERE entry.column_name IS NOT NULL AND entry.referenced IS NOT NULL
), known AS (
    SELECT *, true AS is_known FROM declared
    WHERE dependent IN (SELECT qualified FROM table_columns) AND referenced IN (SELECT qualified FROM table_columns)
), referring AS MATERIALIZED (
    SELECT line_id, table_name, dependent, referenced, value,
           NOT EXISTS (FROM cells held WHERE held.qualified = referenced AND held.value = c.value) AS is_orphan
    FROM cells c JOIN known ON c.qualified = dependent WHERE value IS NOT NULL
)"""

KEY_CHECKS = f"""{_REFERENCES}, measured AS (
    SELECT dependent, referenced, count(value) AS n_checked, count(value) FILTER (is_orphan) AS n_orphans,
           count(DISTINCT value) FILTER (is_orphan) AS n_orphan_values, min(value) FILTER (is_orphan) AS first_orphan
    FROM known LEFT JOIN referring USING (dependent, referenced) GROUP BY ALL
)
SELECT dependent, referenced,
       CASE WHEN n_orphans IS NULL THEN 'unknown_column' WHEN n_orphans > 0 THEN 'violated' ELSE 'holds' END AS status,
       n_checked, n_orphans, n_orphan_values, first_orphan
FROM declared LEFT JOIN measured USING (dependent, referenced)"""

ORPHAN_CELLS = f"""{_REFERENCES}
SELECT line_id, dependent, referenced, value AS cell_value FROM referring WHERE is_orphan"""

DANGLING_LINES = f"""{_REFERENCES}, holders AS MATERIALIZED (
    SELECT line_id, qualified AS referenced, value FROM cells WHERE qualified IN (SELECT referenced FROM known)
), removed(line_id, table_name, round_no) USING KEY (line_id) AS (
    SELECT DISTINCT line_id, table_name, 1 FROM referring WHERE is_orphan
    UNION ALL
    SELECT DISTINCT line_id, table_name, (SELECT max(round_no) + 1 FROM removed)
    FROM referring ANTI JOIN recurring.removed USING (line_id)
    ANTI JOIN (FROM holders ANTI JOIN recurring.removed USING (line_id)) USING (referenced, value)
)
SELECT * FROM removed"""

LABELLED_INCLUSIONS = f"""{_REFERENCES}{overlap_ctes(value="value")}
SELECT dependent, referenced, CASE WHEN declared_keys IS NOT NULL THEN is_known IS NOT NULL END AS is_declared
FROM included LEFT JOIN known USING (dependent, referenced)
JOIN table_columns ON qualified = dependent JOIN tables USING (file_id)"""
