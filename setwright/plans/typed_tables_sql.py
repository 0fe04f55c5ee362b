"""DuckDB reference queries for the typed table jobs.

DuckDB and Spark format doubles >= 10^7 or < 10^-3 differently, so string values match only between those bounds.
"""

from setwright.plans.profiling_sql import REPORT_LINES, overlap_ctes
from setwright.plans.typed_tables import WAREHOUSE_TABLES

_CELLS = "WITH cells AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, bare, value
            FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, 'null') FROM {table})
                  ON COLUMNS(*) INTO NAME bare VALUE value)"""
        for table in WAREHOUSE_TABLES
    )
)
_OVERLAPS = _CELLS + overlap_ctes("bare")

INCLUSIONS = f"{_OVERLAPS} SELECT dependent, referenced FROM included"

CELLS = f"{_CELLS} SELECT bare AS column_name, value AS cell_value FROM cells"

ATTRIBUTE_SETS_BY_TABLE = f"""{_CELLS}
SELECT table_name, value AS cell_value, string_agg(DISTINCT bare, ', ' ORDER BY bare) AS column_list
FROM cells GROUP BY ALL"""

LINEITEM_ATTRIBUTE_SETS = f"""
SELECT cell_value, column_list FROM ({ATTRIBUTE_SETS_BY_TABLE}) WHERE table_name = 'lineitem'"""

INCLUSION_LISTS = f"""{_OVERLAPS}
SELECT dependent, coalesce(array_to_string(list_filter(names, lambda n: n <> dependent), ', '), '') AS referenced_list,
       count(*) AS n_values
FROM (SELECT unnest(names) AS dependent, names FROM value_sets) GROUP BY dependent, names"""

INCLUDING_COLUMNS = f"""{_OVERLAPS}
SELECT name AS dependent, coalesce(string_agg(referenced, ', ' ORDER BY referenced), '') AS referenced_list, n_values
FROM sizes LEFT JOIN included ON name = included.dependent GROUP BY name, n_values"""

INCLUDED_COLUMNS = f"SELECT * FROM ({INCLUDING_COLUMNS}) WHERE referenced_list <> ''"

SORTED_INCLUSIONS = f"""
SELECT dependent, row_number() OVER (ORDER BY dependent)::INT AS line_no, referenced_list FROM ({INCLUDED_COLUMNS})"""

INCLUSION_REPORT = _OVERLAPS + REPORT_LINES
