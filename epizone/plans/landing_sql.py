"""DuckDB SQL equivalents of the landing jobs, reading from the packed ``landing_files`` table."""

from epizone.functions.names import HEADER_TRANSLATIONS
from epizone.operators.sheet_files import COMMON_COLUMNS
from epizone.operators.sheets import STATUS_WORDS
from epizone.plans.inputs_sql import (
    clean_zone,
    parse_date_cell,
    format_each,
    fold_to_ascii,
    is_header,
    parse_number_cell,
    extract_file_stem,
    trim_cell,
    unwrap_cell,
    zone,
)

_FILE_TEXTS = rf"""
    SELECT file_path, string_split(file_path, '/')[-1] AS name, {extract_file_stem("file_path")} AS stem,
           regexp_replace(decode(payload, 'ignore'), '^\x{{FEFF}}', '') AS text
    FROM landing_files WHERE payload IS NOT NULL
"""

_SPLIT_CELLS = """
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell))"""

_PARSED_FILES = rf"""
    SELECT *, coalesce(list_max(list_transform(records, lambda cells: len(cells))), 0)::INT AS max_cells,
           {is_header("records[1][1]")} AS has_header
    FROM (
        SELECT file_path, name, stem, list_transform(
            list_filter(regexp_split_to_array(text, '\r?\n'), lambda line: regexp_matches(line, '[^ \t\r\n]')),
            lambda line: {_SPLIT_CELLS}) AS records
        FROM ({_FILE_TEXTS}) WHERE name GLOB '*.csv'
    )
"""


def _select_data_records(file_filter: str) -> str:
    return f"""
        FROM (
            SELECT * EXCLUDE (records), records[1] AS header, unnest(records) AS cells
            FROM ({_PARSED_FILES}) WHERE {file_filter}
        ) WHERE NOT {is_header("cells[1]")}"""


_IS_VALID_REPORT_FILE = "name GLOB 'sitrep*.csv' AND max_cells >= 3 AND NOT (has_header AND len(records[1]) > 3)"

LANDED_REPORTS = f"""
    SELECT {zone("cells[1]")} AS zone, {parse_date_cell("cells[2]")} AS date,
           coalesce(string_split(stem, '__')[2], CASE WHEN has_header THEN {trim_cell("header[3]")} END, 'value')
           AS metric,
           max({parse_number_cell("cells[3]")}) AS value, count(*) AS n_records
    FROM ({_select_data_records(_IS_VALID_REPORT_FILE)}) GROUP BY 1, 2, 3
"""

LANDED_RESPONSES = f"""
    SELECT file_path, stem AS indicator, {zone("cells[1]")} AS zone, {parse_date_cell("cells[2]")} AS date,
           nullif({trim_cell("cells[3]")}, '') AS value
    FROM ({_select_data_records("name GLOB 'response*.csv' AND max_cells >= 3")})
"""

LANDED_STATIC_VALUES = f"""
    SELECT file_path, regexp_replace(stem, '^population__', '') AS metric, {zone("cells[1]")} AS zone,
           {parse_number_cell("cells[2]")} AS value
    FROM ({_select_data_records("name = 'population__pop_count.csv' OR name GLOB 'mobility*.csv'")})
    WHERE max_cells >= 2 AND NOT name GLOB '*.matrix.csv'
"""

LANDED_DENSITIES = f"""
    SELECT DISTINCT {zone(unwrap_cell("cells[1]"))} AS zone,
           coalesce({parse_number_cell(unwrap_cell("cells[if(max_cells >= 3, 3, 2)]"))}, 0) AS pop_density
    FROM ({_select_data_records("name = 'population__pop_density.csv'")}) WHERE zone IS NOT NULL
"""

LANDED_MATRIX_CELLS = f"""
    WITH matrix_rows AS (
        SELECT file_path, name = 'road__travel_time.csv' AS is_road, records[1] AS header,
               generate_subscripts(records[2:], 1) AS row_no, unnest(records[2:]) AS cells
        FROM ({_PARSED_FILES}) WHERE name = 'road__travel_time.csv' OR name GLOB '*.matrix.csv'
    ), labelled AS (
        SELECT *, {zone("cells[1 + is_road::INT]")} AS origin, cells[2 + is_road::INT:] AS figures
        FROM matrix_rows
    ), misaligned AS (
        SELECT file_path FROM labelled WHERE is_road AND {parse_number_cell("figures[row_no]")} IS DISTINCT FROM 0
    ), entries AS (
        SELECT file_path, is_road, header, row_no, origin, generate_subscripts(figures, 1) AS col_no,
               unnest(figures) AS figure
        FROM labelled WHERE file_path NOT IN (FROM misaligned)
    )
    SELECT e.file_path, e.row_no::INT AS row_no, col_no::INT AS col_no, e.origin,
           if(e.is_road, target.origin, {zone("e.header[col_no + 1]")}) AS destination,
           {parse_number_cell("figure")} AS value
    FROM entries e LEFT JOIN labelled target ON e.file_path = target.file_path AND e.col_no = target.row_no
    WHERE value IS NOT NULL
"""

LANDED_BULLETINS = f"""
    SELECT file_path, stem AS source, text AS body, length(text) AS n_chars FROM ({_FILE_TEXTS}) WHERE name GLOB '*.txt'
"""

MANIFEST = """
    SELECT file_path, payload IS NOT NULL AS present, octet_length(payload) AS size_bytes,
           sha256(payload) AS sha256
    FROM landing_files
"""

FILE_SHAPES = rf"""
    SELECT file_path, len(records) AS n_records, max_cells, has_header,
           CASE WHEN max_cells < if(regexp_matches(name, '^(sitrep|response)'), 3, 2) THEN 'too_few_columns'
                WHEN name GLOB 'sitrep*' AND has_header AND len(records[1]) > 3 THEN 'several_value_columns'
                ELSE 'ok' END AS status
    FROM ({_PARSED_FILES})
    WHERE regexp_matches(name, '^(sitrep|response|mobility|population)') AND NOT name GLOB '*.matrix.csv'
"""

_HEADER_TRANSLATION_CASES = " ".join(
    f"WHEN '{french}' THEN '{english}'"
    for french, english in HEADER_TRANSLATIONS.items()
)

HEADER_NAMES = f"""
    WITH headers AS (
        SELECT file_path, generate_subscripts(records[1], 1)::INT AS col_no, unnest(records[1]) AS raw_name
        FROM ({_PARSED_FILES}) WHERE name = 'fiches.csv'
    ), cleaned AS (
        SELECT * EXCLUDE (plain),
               trim(regexp_replace(CASE plain {_HEADER_TRANSLATION_CASES} ELSE plain END, '[^a-z0-9]+', '_', 'g'), '_')
               AS clean_name
        FROM (SELECT *, lower({trim_cell("raw_name")}) AS plain FROM headers)
    )
    SELECT *, count(*) OVER (PARTITION BY file_path, clean_name) > 1 AS collides FROM cleaned
"""


def _cell_for_column(name: str) -> str:
    return f"max(cell) FILTER (name = '{name}')"


DELIVERED_FILES = rf"""
    SELECT file_path, received_at, string_split(file_path, '/')[-1] AS name, list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(decode(payload, 'ignore'), '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: regexp_matches(line, '[^ \t\r\n]')),
        lambda line: {_SPLIT_CELLS}) AS records
    FROM (SELECT *, to_timestamp(0) AS received_at FROM landing_files UNION ALL BY NAME FROM landing_updates)
    WHERE payload IS NOT NULL AND name GLOB '*.csv'
"""

_STATUS_TRANSLATION_CASES = " ".join(
    f"WHEN '{french}' THEN '{english}'" for french, english in STATUS_WORDS.items()
)

LANDED_SHEETS = f"""
    WITH sheets AS (
        SELECT * EXCLUDE (name) FROM ({DELIVERED_FILES}) WHERE name = 'fiches.csv'
    ), entries AS (
        SELECT file_path, received_at, row_no, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS cell
        FROM (SELECT *, generate_subscripts(records, 1)::INT - 1 AS row_no, unnest(records) AS cells FROM sheets)
    ), words AS (
        SELECT *, {fold_to_ascii("cell")} AS word FROM entries
    ), headers AS (
        SELECT file_path, received_at, col_no, trim(regexp_replace(lower(word), '[^a-z0-9]+', '_', 'g'), '_') AS plain,
               nullif(CASE plain {_HEADER_TRANSLATION_CASES} WHEN 'nom_province' THEN 'province' ELSE plain END, '') AS meaning
        FROM words WHERE row_no = 0
    ), firsts AS (
        SELECT *, meaning IS NOT NULL AND col_no = min(col_no) OVER (PARTITION BY file_path, received_at, meaning)
               AS is_first
        FROM headers
    ), named AS (
        SELECT *, if(is_first, meaning, coalesce(meaning, 'column') || '__' || col_no) AS name,
               bool_or(word IN ({format_each("'{0}'", STATUS_WORDS)})) OVER (PARTITION BY file_path, received_at, col_no)
               AS is_status
        FROM words LEFT JOIN firsts USING (file_path, received_at, col_no) WHERE row_no > 0
    ), tallies AS (
        SELECT file_path, received_at, row_no, {format_each(_cell_for_column("{0}") + " AS {0}", COMMON_COLUMNS)},
               list((name, shown) ORDER BY col_no) FILTER (
                   name NOT IN ({format_each("'{0}'", COMMON_COLUMNS)}) AND shown <> ''
                   AND upper({trim_cell("cell")}) NOT IN ('ND', 'N/D', 'NULL')) AS others
        FROM (SELECT *, if(is_status, CASE word {_STATUS_TRANSLATION_CASES} ELSE word END, {trim_cell("cell")}) AS shown FROM named)
        GROUP BY file_path, received_at, row_no
    )
    SELECT file_path, row_no, {clean_zone("health_zone")} AS health_zone, {fold_to_ascii("province")} AS province,
           {parse_date_cell("date")} AS date, {parse_number_cell("confirmed_cases")} AS confirmed_cases,
           {parse_number_cell("suspected_cases")} AS suspected_cases, {parse_number_cell("deaths")} AS deaths,
           {parse_number_cell("recovered")} AS recovered,
           coalesce(to_json(map_from_entries(others))::VARCHAR, '{{}}') AS other_columns, received_at
    FROM tallies
"""

MOBILITY_FILE_COVERAGE = f"""
    WITH files AS (
        SELECT file_path, name GLOB '*.matrix.csv' AS is_matrix,
               if(is_matrix, coalesce(len(records[1]) - 1, 0), 1)::INT AS n_cols
        FROM ({_PARSED_FILES}) WHERE name GLOB 'mobility*.csv'
    ), records AS (
        SELECT file_path, {zone("cells[1]")} AS zone,
               n_cols - list_count(list_transform(cells[2:n_cols + 1], lambda cell: {parse_number_cell("cell")})) AS missing
        FROM ({_select_data_records("name GLOB 'mobility*.csv'")}) JOIN files USING (file_path)
    )
    SELECT file_path, if(is_matrix, 'matrix', 'vector') AS file_kind, count(missing) AS n_rows, n_cols,
           CASE WHEN is_matrix THEN n_rows = n_cols END AS is_square, count(DISTINCT zone_name) AS zones_covered,
           (SELECT count(*) FROM zone_status) AS zones_total, coalesce(sum(missing), 0)::BIGINT AS missing_cells,
           if(missing_cells > 0, 'warn', 'pass') AS status
    FROM files LEFT JOIN records USING (file_path) LEFT JOIN zone_status ON zone = zone_name
    GROUP BY file_path, is_matrix, n_cols
"""
