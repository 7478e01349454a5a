"""DuckDB reference queries for the training tables."""

from epizone.columns import METRICS, MOBILITY_COLUMNS, MODELLING_COLUMNS, PROXIMITY
from epizone.operators.missing_values import DEFAULT_MISSING_VALUE_POLICY
from epizone.plans.context_sql import POPULATION, SHORT_TRIPS
from epizone.plans.inputs_sql import IN_WINDOW, PANEL, clean_zone, format_each
from epizone.plans.travel_sql import NEAREST_OTHER_ACTIVE

TRAINING_COLUMNS = [
    *METRICS,
    PROXIMITY,
    *MOBILITY_COLUMNS.values(),
    "pop_count",
    "pop_density",
]

TRAINING_TABLE = f"""
    SELECT * FROM ({PANEL})
    LEFT JOIN ({NEAREST_OTHER_ACTIVE}) USING (zone, date)
    LEFT JOIN ({SHORT_TRIPS}) USING (zone)
    LEFT JOIN ({POPULATION}) USING (zone)
    WHERE {IN_WINDOW}
"""

TRAINING_CELLS = f"""
    SELECT * FROM ({TRAINING_TABLE}) UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(TRAINING_COLUMNS)}))
"""

# SQL cannot drop columns based on their data, so the policy is applied in long format (one row per cell).
POLICY_STEPS = f"""
    step0 AS ({TRAINING_CELLS}),
    step1 AS (
        FROM step0 WHERE NOT starts_with(name, 'national_') AND name NOT IN ({format_each("'{0}'", DEFAULT_MISSING_VALUE_POLICY.redundant)})
    ), step2 AS (
        FROM step1 WINDOW own AS (PARTITION BY name)
        QUALIFY name = 'new_suspected_cases' OR 10 * count(value) OVER own >= 3 * count(*) OVER own
    ), step3 AS (
        SELECT zone, date, name,
               CASE WHEN starts_with(name, 'cumulative_')
                    THEN last_value(value IGNORE NULLS) OVER (PARTITION BY zone, name ORDER BY date)
                    ELSE value END AS value
        FROM step2
    ), step4 AS (
        FROM step3 QUALIFY count(value) FILTER (name = 'new_suspected_cases') OVER (PARTITION BY zone, date) = 1
    ), step5 AS (
        FROM step4 WHERE name NOT IN ({format_each("'{0}'", DEFAULT_MISSING_VALUE_POLICY.secondary)})
    ), step6 AS (
        SELECT zone, date, name, if(starts_with(name, 'mobility_'), coalesce(value, 0), value) AS value FROM step5
    ), step7 AS (
        FROM step6 QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY zone, date)
    )
"""

_PIVOT_TEMPLATE = "max(value) FILTER (name = '{0}') AS {0}"

FINAL_TRAINING_TABLE = f"""
    WITH {POLICY_STEPS} SELECT zone, date, {format_each(_PIVOT_TEMPLATE, MODELLING_COLUMNS)} FROM step7 GROUP BY zone, date
"""

STORED_TRAINING_TABLES = f"""
    WITH {POLICY_STEPS}, both_tables AS (
        SELECT 'training_table_raw' AS table_name, zone, date, name, value FROM step0
        UNION ALL SELECT 'training_table_final', zone, date, name, value FROM step7
    )
    SELECT table_name, {clean_zone("zone")} AS health_zone, date, {format_each(_PIVOT_TEMPLATE, TRAINING_COLUMNS)}
    FROM both_tables GROUP BY table_name, zone, date
"""
