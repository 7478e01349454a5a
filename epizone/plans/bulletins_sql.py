"""DuckDB reference queries for the bulletin jobs."""

from collections.abc import Sequence

from epizone.functions.prose import BORDER_TERMS, SEVERITY_TERMS
from epizone.plans.inputs_sql import format_each

_BULLETIN_TEXTS = """
    SELECT file_name[:-5] AS source, coalesce(body, '') AS body FROM bulletins WHERE ends_with(file_name, '.txt')
"""


def _extract_count_before(phrase: str) -> str:
    number_text = (
        rf"regexp_extract(body, '(?i)([0-9][0-9, \t\r\n]*)[ \t\r\n]{phrase}', 1)"
    )
    return f"try_cast(regexp_replace({number_text}, '[^0-9]', '', 'g') AS BIGINT)"


def _matched_terms(terms: Sequence[str]) -> str:
    case_exprs = format_each(
        "CASE WHEN contains(lower(body), '{0}') THEN '{0}' END", sorted(terms)
    )
    return f"concat_ws('|', {case_exprs})"


_EXTRACTED_COUNTS = f"""
    SELECT source, {_extract_count_before("confirmed cases")} AS total_cases, {_extract_count_before("deaths")} AS total_deaths,
           (2000 * nullif(total_deaths, 0)::HUGEINT + total_cases) // (2 * nullif(total_cases, 0)::HUGEINT)
           AS tenths
    FROM ({_BULLETIN_TEXTS})
"""

BULLETIN_COUNTS = f"SELECT * EXCLUDE (tenths), tenths / 10 AS case_fatality_ratio FROM ({_EXTRACTED_COUNTS})"

BULLETIN_FLAGS = f"""
    SELECT source, {_matched_terms(SEVERITY_TERMS)} AS severity_flags, {_matched_terms(BORDER_TERMS)} AS cross_border_mentions
    FROM ({_BULLETIN_TEXTS})
"""

ZONE_MENTIONS = f"""
    SELECT source, zone
    FROM (SELECT source, lower(body) AS text FROM ({_BULLETIN_TEXTS}))
    JOIN (SELECT zone_name AS zone, lower(zone_name) AS name FROM zone_status) ON contains(text, name)
    WHERE zone <> ''
"""

BRIEFINGS = f"""
    WITH named AS (SELECT source, list(zone ORDER BY zone) AS zones FROM ({ZONE_MENTIONS}) GROUP BY source),
    headlines AS (
        SELECT *, concat_ws('; ', format('{{:,}} confirmed cases', total_cases),
                            format('{{:,}} deaths', total_deaths),
                            'case-fatality ratio ' || (tenths // 10) || '.' || (tenths % 10) || '%') AS head
        FROM ({_EXTRACTED_COUNTS})
    )
    SELECT source,
           concat('Latest bulletin (', source, ') reports ', if(head = '', 'counts not detected in text', head),
                  '.', ' Zones named: ' || array_to_string(zones[:8], ', ') || '.',
                  if(cross_border_mentions = '', '', ' Cross-border risk flagged.')) AS summary,
           total_cases, total_deaths, tenths / 10 AS case_fatality_ratio,
           coalesce(array_to_string(zones, '|'), '') AS affected_zones, severity_flags, cross_border_mentions
    FROM headlines JOIN ({BULLETIN_FLAGS}) USING (source) LEFT JOIN named USING (source)
"""

LATEST_BRIEFING = f"""
    (FROM ({BRIEFINGS}) ORDER BY source || '.txt' DESC LIMIT 1)
    UNION ALL
    SELECT 'none', 'No bulletin was found.', NULL, NULL, NULL, '', '', '' WHERE NOT EXISTS ({_BULLETIN_TEXTS})
"""
