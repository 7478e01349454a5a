"""DuckDB reference queries for the panel jobs."""

from epizone.columns import METRICS
from epizone.plans.inputs_sql import (
    CURRENT_ALIASES,
    IN_WINDOW,
    MERGED_REPORTS,
    PANEL,
    PARSED_LINES,
    REPORTS,
    clean_zone,
    format_each,
    is_header,
    zone,
)

_CUMULATIVE_METRICS = [metric for metric in METRICS if metric.startswith("cumulative_")]

PANEL_PARTS = f"""
    WITH merged AS ({MERGED_REPORTS})
    SELECT CASE WHEN zone IS NULL THEN 'national' WHEN date IS NULL THEN 'undated' ELSE 'zone_level' END
           AS output_name, *
    FROM merged
    UNION ALL
    SELECT 'training_window', * FROM merged WHERE zone IS NOT NULL AND {IN_WINDOW}
"""

UNDATED_VALUES = f"""
    SELECT zone, metric, value, count(*) AS n_lines, max(received_at) AS received_at FROM ({PARSED_LINES})
    WHERE zone IS NOT NULL AND date IS NULL AND value IS NOT NULL GROUP BY zone, metric, value
"""

FORWARD_FILLED_PANEL = f"""
    SELECT zone, date, {format_each("last_value({0} IGNORE NULLS) OVER so_far AS {0}", _CUMULATIVE_METRICS)}
    FROM ({PANEL}) WINDOW so_far AS (PARTITION BY zone ORDER BY date)
"""

LATEST_VALUES = f"""
    SELECT zone, metric, date, value FROM ({REPORTS}) WHERE value IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY zone, metric)
"""

ZONE_NAME_VARIANTS = f"""
    WITH spellings AS (
        SELECT {zone("nom")} AS zone, count(*) AS n_lines FROM sitrep_lines
        WHERE NOT {is_header("nom")} GROUP BY 1
    ), resolved AS (
        SELECT zone, n_lines, coalesce(canonical_nom, zone) AS canonical_zone
        FROM spellings LEFT JOIN ({CURRENT_ALIASES}) ON zone = observed_name WHERE zone IS NOT NULL
    ), cleaned AS (
        SELECT *, {clean_zone("canonical_zone")} AS clean_zone FROM resolved
    )
    SELECT *, canonical_zone IN (SELECT zone_name FROM zone_status) AS is_known,
           count(*) OVER (PARTITION BY clean_zone) AS n_spellings
    FROM cleaned
"""
