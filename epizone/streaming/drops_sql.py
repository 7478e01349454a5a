"""DuckDB SQL reference query for the latest cell values after all file drops are ingested."""

from epizone.plans.inputs_sql import (
    parse_date_cell,
    is_header,
    parse_number_cell,
    extract_file_stem,
    trim_cell,
    zone,
)
from epizone.plans.landing_sql import DELIVERED_FILES

LATEST_CELLS = f"""
    WITH files AS (
        SELECT *, regexp_extract(name, '^(sitrep|response)') AS table_name, {extract_file_stem("name")} AS stem,
               {is_header("records[1][1]")} AS has_header
        FROM ({DELIVERED_FILES}) WHERE list_max(list_transform(records, lambda cells: len(cells))) >= 3
    ), lines AS (
        SELECT table_name, received_at, unnest(records) AS cells,
               if(table_name = 'response', stem, coalesce(
                   string_split(stem, '__')[2], CASE WHEN has_header THEN {trim_cell("records[1][3]")} END, 'value'
               )) AS column_name
        FROM files WHERE table_name = 'response' OR table_name = 'sitrep' AND NOT (has_header AND len(records[1]) > 3)
    ), latest AS (
        SELECT table_name, {zone("cells[1]")} AS zone, {parse_date_cell("cells[2]")} AS date, column_name, cells[3] AS cell,
               min(received_at) OVER (PARTITION BY table_name, column_name) > to_timestamp(0) AS is_new_column
        FROM lines WHERE NOT {is_header("cells[1]")}
        QUALIFY received_at = max(received_at) OVER (PARTITION BY table_name, zone, date, column_name)
    )
    SELECT table_name, zone, date, column_name, max({parse_number_cell("cell")}) FILTER (table_name = 'sitrep') AS number_value,
           max(nullif({trim_cell("cell")}, '')) FILTER (table_name = 'response') AS text_value, is_new_column
    FROM latest GROUP BY table_name, zone, date, column_name, is_new_column
    HAVING number_value IS NOT NULL OR text_value IS NOT NULL
"""
