"""DuckDB reference queries for the profiling jobs. Value sets are compared directly."""


def _split_cells_sql(line_expr: str) -> str:
    return rf"""list_transform(
        regexp_extract_all(';' || {line_expr}, ';("(?:[^"\\]|\\.?)*"?|[^;]*)', 1),
        lambda cell: nullif(CASE WHEN cell[1] = '"'
            THEN regexp_replace(regexp_extract(cell, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
            ELSE cell END, ''))"""


EXPORT_CELLS = f"""
WITH RECURSIVE tables AS (
    SELECT file_id, left(file_path, -4) AS table_name, {_split_cells_sql("header_line")} AS header, declared_keys
    FROM export_files WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
), header_cells AS (
    SELECT file_id, table_name, unnest(header) AS bare, generate_subscripts(header, 1) AS place FROM tables
), table_columns AS (
    SELECT *, table_name || '.' || bare AS qualified,
           CASE WHEN count(*) OVER (PARTITION BY bare) > 1 THEN table_name || '.' || bare ELSE bare END AS shortest
    FROM header_cells
), table_rows AS MATERIALIZED (
    SELECT file_id, line_id, landed_at, {_split_cells_sql("line_text")} AS row_cells
    FROM export_lines WHERE replace(line_text, ' ', '') <> ''
), cells AS MATERIALIZED (
    SELECT * EXCLUDE (row_cells), row_cells[place] AS value FROM table_rows JOIN table_columns USING (file_id)
)"""

NULL_AS_TEXT = "coalesce(value, 'null')"


def overlap_ctes(name_col: str = "qualified", value: str = NULL_AS_TEXT) -> str:
    """Return CTEs to append after ``cells``: per-column distinct values and counts, and overlapping column pairs."""
    return f""", held AS MATERIALIZED (
    SELECT {name_col} AS name, {value} AS held_value, count(*) AS n_cells FROM cells WHERE {value} IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT name, count(*) AS n_values, max(n_cells) = 1 AS is_unique FROM held GROUP BY name
), shared AS (
    SELECT a.name AS dependent, b.name AS referenced, count(*) AS n_shared
    FROM held a JOIN held b ON a.held_value = b.held_value AND a.name <> b.name GROUP BY ALL
), pairs AS (
    SELECT shared.*, d.n_values AS n_dependent, r.n_values AS n_referenced, r.is_unique
    FROM shared JOIN sizes d ON d.name = dependent JOIN sizes r ON r.name = referenced
), included AS MATERIALIZED (
    SELECT * FROM pairs WHERE n_shared = n_dependent
), value_sets AS (
    SELECT held_value, list(name ORDER BY name) AS names FROM held GROUP BY held_value
)"""


REPORT_LINES = """
SELECT dependent, row_number() OVER (ORDER BY dependent)::INT AS line_no,
       dependent || ' < ' || string_agg(referenced, ', ' ORDER BY referenced) AS report_line
FROM included GROUP BY dependent"""

FOLDER_REPORT = EXPORT_CELLS + overlap_ctes("bare") + REPORT_LINES

FOLDER_ROWS = f"""{EXPORT_CELLS}
SELECT table_name, count(*)::INT AS n_columns, (count(*) - count(value))::INT AS n_nulls,
       string_agg(coalesce(value, ''), chr(9) ORDER BY place) AS row_text
FROM cells GROUP BY table_name, line_id"""

COLUMN_PROFILE = f"""{EXPORT_CELLS}
SELECT qualified AS column_name, count(line_id) AS n_rows, count(line_id) - count(value) AS n_nulls,
       count(DISTINCT value) AS n_distinct, min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length, count(value) > 0 AND count(value) = count(DISTINCT value) AS is_unique
FROM table_columns LEFT JOIN cells USING (qualified) GROUP BY qualified"""

VALUE_INDEX = f"""{EXPORT_CELLS}{overlap_ctes()}
SELECT held_value AS cell_value, len(names)::INT AS n_columns, array_to_string(names, ', ') AS column_list
FROM value_sets"""

ATTRIBUTE_SET_COUNTS = f"""{EXPORT_CELLS}{overlap_ctes()}
SELECT array_to_string(names, ', ') AS column_list, len(names)::INT AS n_columns, count(*) AS n_values
FROM value_sets GROUP BY names"""

QUALIFIED_INCLUSIONS = f"""{EXPORT_CELLS}{overlap_ctes("shortest")}
SELECT dependent, referenced,
       EXISTS (FROM included back WHERE back.dependent = i.referenced AND back.referenced = i.dependent) AS mutual
FROM included i"""

SIZED_INCLUSIONS = f"{EXPORT_CELLS}{overlap_ctes()} SELECT dependent, referenced, n_dependent AS n_values FROM included"

FOREIGN_KEY_CANDIDATES = f"""{EXPORT_CELLS}{overlap_ctes(value="value")}
SELECT dependent, referenced, n_dependent, n_referenced, n_dependent / n_referenced AS coverage
FROM included WHERE is_unique"""

COLUMN_CONTAINMENT = f"""{EXPORT_CELLS}{overlap_ctes(value="value")}
SELECT dependent, referenced, n_dependent AS n_values, n_shared, n_shared / n_dependent AS containment
FROM pairs WHERE 10 * n_shared >= 9 * n_dependent"""

EXACT_SIMILARITIES = f"""{EXPORT_CELLS}{overlap_ctes(value="value")}
SELECT dependent AS left_column, referenced AS right_column,
       n_shared / (n_dependent + n_referenced - n_shared) AS similarity
FROM pairs WHERE dependent < referenced"""

_GROUPS = """, contents AS (
    SELECT name, list(held_value ORDER BY held_value) AS content FROM held GROUP BY name
), grouped AS (
    SELECT name AS column_name, min(name) OVER same AS group_name, (count(*) OVER same)::INT AS group_size,
           len(content) AS n_values
    FROM contents WINDOW same AS (PARTITION BY content)
)"""

EQUIVALENT_COLUMNS = f"{EXPORT_CELLS}{overlap_ctes()}{_GROUPS} SELECT * FROM grouped WHERE group_size > 1"

MINIMAL_COVER = f"""{EXPORT_CELLS}{overlap_ctes()}{_GROUPS}, edges AS (
    SELECT dependent, referenced FROM included
    WHERE dependent IN (SELECT group_name FROM grouped) AND referenced IN (SELECT group_name FROM grouped)
)
SELECT * FROM edges EXCEPT SELECT a.dependent, b.referenced FROM edges a JOIN edges b ON a.referenced = b.dependent"""

TABLE_JOIN_PATHS = f"""{EXPORT_CELLS}{overlap_ctes(value="value")}, links AS MATERIALIZED (
    SELECT DISTINCT d.table_name AS from_table, r.table_name AS to_table
    FROM included JOIN table_columns d ON d.qualified = dependent JOIN table_columns r ON r.qualified = referenced
    WHERE is_unique
), walks AS (
    SELECT from_table, to_table, 1 AS hops FROM links
    UNION
    SELECT w.from_table, l.to_table, hops + 1 FROM walks w JOIN links l ON l.from_table = w.to_table
    WHERE hops < (SELECT count(*) FROM tables)
)
SELECT from_table, to_table, min(hops) AS hops FROM walks WHERE from_table <> to_table GROUP BY ALL"""

DAILY_INCLUSION_CHANGES = f"""{EXPORT_CELLS}, held AS MATERIALIZED (
    SELECT landed_on, qualified AS name, value
    FROM (SELECT qualified, value, min(landed_at::DATE) AS since FROM cells WHERE value IS NOT NULL GROUP BY ALL)
    JOIN (SELECT DISTINCT landed_at::DATE AS landed_on FROM cells) ON since <= landed_on
), holding AS (
    SELECT landed_on, dependent, referenced
    FROM (SELECT landed_on, a.name AS dependent, b.name AS referenced, count(*) AS n
          FROM held a JOIN held b USING (landed_on, value) WHERE a.name <> b.name GROUP BY ALL)
    JOIN (SELECT landed_on, name AS dependent, count(*) AS n FROM held GROUP BY ALL) USING (landed_on, dependent, n)
), days AS (
    SELECT landed_on, lead(landed_on) OVER (ORDER BY landed_on) AS next_day FROM held GROUP BY landed_on
), held_before AS (
    SELECT next_day AS landed_on, dependent, referenced FROM holding JOIN days USING (landed_on)
    WHERE next_day IS NOT NULL
)
SELECT *, 'gained' AS change_kind FROM (FROM holding EXCEPT FROM held_before)
UNION ALL SELECT *, 'lost' FROM (FROM held_before EXCEPT FROM holding)"""

TABLE_VALUE_INDEX = f"""{EXPORT_CELLS}
SELECT table_name, {NULL_AS_TEXT} AS cell_value, string_agg(DISTINCT bare, ', ' ORDER BY bare) AS column_list,
       count(*) AS n_cells, min(landed_at) AS first_landed
FROM cells GROUP BY ALL"""
