"""DuckDB SQL equivalents of the response, mobility, population and case sheet jobs."""

from epizone.columns import MOBILITY_COLUMNS, RESPONSE_INDICATORS
from epizone.plans.inputs_sql import (
    CURRENT_ALIASES,
    STATIC_VALUES,
    clean_zone,
    parse_date_cell,
    format_each,
    fold_to_ascii,
    is_header,
    parse_number_cell,
    extract_file_stem,
    trim_cell,
    zone,
)

_RESPONSES = f"""
    SELECT {zone("nom")} AS zone, {parse_date_cell("date_text")} AS date, {extract_file_stem("file_name")} AS indicator,
           nullif({trim_cell("value_text")}, '') AS value
    FROM response_lines WHERE NOT {is_header("nom")}
"""

MERGED_RESPONSES = f"""
    SELECT zone, date, {format_each("max(value) FILTER (indicator = '{0}') AS {0}", RESPONSE_INDICATORS)}
    FROM ({_RESPONSES}) GROUP BY zone, date
"""

RESPONSES_BY_PLACE = f"""
    WITH placed AS (
        SELECT coalesce(canonical_nom, zone, 'PAYS') AS place, date, indicator, max(value) AS value
        FROM ({_RESPONSES}) LEFT JOIN ({CURRENT_ALIASES}) ON zone = observed_name
        WHERE date IS NOT NULL AND value IS NOT NULL AND NOT ends_with(indicator, '_en') GROUP BY 1, 2, 3
    )
    SELECT *, CASE WHEN place = 'PAYS' THEN 'national'
                   WHEN place IN (SELECT province FROM zone_status) THEN 'province'
                   ELSE 'zone' END AS place_level
    FROM placed
"""

_MOBILITY = f"SELECT * FROM ({STATIC_VALUES}) WHERE starts_with(metric, 'mobility')"
_MOBILITY_CELLS = (
    f"max(value) FILTER (metric = '{metric}') AS {column}"
    for metric, column in MOBILITY_COLUMNS.items()
)

MOBILITY_CELLS = f"SELECT * FROM ({_MOBILITY}) WHERE value IS NOT NULL"

SHORT_TRIPS = (
    f"SELECT zone, {', '.join(_MOBILITY_CELLS)} FROM ({_MOBILITY}) GROUP BY zone"
)

DUPLICATE_METRIC_AGREEMENT = f"""
    WITH mobility AS ({_MOBILITY}),
    pairs AS (SELECT DISTINCT metric FROM mobility WHERE metric || '__static' IN (SELECT metric FROM mobility)),
    compared AS (
        SELECT a.metric, abs(a.value - b.value) > 1e-8 + 1e-5 * abs(b.value) AS differs
        FROM mobility a JOIN mobility b ON a.zone = b.zone AND b.metric = a.metric || '__static'
    )
    SELECT metric, count(differs) AS n_compared, count(*) FILTER (differs) AS n_different,
           n_different = 0 AS passed
    FROM pairs LEFT JOIN compared USING (metric) GROUP BY metric
"""

POPULATION = f"""
    SELECT zone, max(value) FILTER (metric = 'population__pop_count') AS pop_count,
           max(value) FILTER (metric = 'population__pop_density') AS pop_density
    FROM ({STATIC_VALUES}) WHERE metric IN ('population__pop_count', 'population__pop_density') GROUP BY zone
"""


def _translate_status(column: str) -> str:
    translated = f"""
        CASE {fold_to_ascii(column)} WHEN 'Oui' THEN 'Yes' WHEN 'Non' THEN 'No' WHEN 'Vrai' THEN 'True'
            WHEN 'Faux' THEN 'False' WHEN 'Suspect' THEN 'Suspected' WHEN 'Confirme' THEN 'Confirmed'
            WHEN 'Decede' THEN 'Deceased' END"""
    return f"""
        CASE WHEN count({translated}) OVER () > 0 THEN coalesce({translated}, {fold_to_ascii(column)}) ELSE {column} END"""


CLEAN_SHEETS = f"""
    SELECT sheet_id, {clean_zone("zone_de_sante")} AS health_zone, {fold_to_ascii("province")} AS province,
           {parse_date_cell("date_rapport")} AS date, {parse_number_cell("cas_confirmes")} AS confirmed_cases,
           {parse_number_cell("cas_suspects")} AS suspected_cases, {parse_number_cell("deces")} AS deaths,
           {parse_number_cell("gueris")} AS recovered, {parse_number_cell("lits_occupes")} AS lits_occupes,
           {_translate_status("statut")} AS statut, {_translate_status("alerte_validee")} AS alerte_validee,
           {_translate_status("remarque")} AS remarque
    FROM case_sheets
"""
