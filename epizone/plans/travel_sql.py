"""DuckDB reference queries for the travel time jobs."""

from epizone.plans.inputs_sql import (
    CURRENT_ALIASES,
    IN_WINDOW,
    REPORTS,
    finite_or_null,
    unwrap_cell,
    zone,
)

_NUMBERED_ROWS = f"""
    SELECT matrix_id, {zone("nom")} AS zone, travel_minutes,
           row_number() OVER (PARTITION BY matrix_id ORDER BY row_index) AS row_no,
           count(*) OVER (PARTITION BY matrix_id) AS height
    FROM travel_matrix
"""

MATRIX_VALIDATION = f"""
    SELECT matrix_id, count(*) AS n_rows,
           count(*) FILTER (len(travel_minutes) IS DISTINCT FROM height) AS n_wrong_length,
           count(*) FILTER (travel_minutes[row_no] IS DISTINCT FROM 0) AS n_bad_diagonal,
           n_wrong_length + n_bad_diagonal = 0 AS is_sound
    FROM ({_NUMBERED_ROWS}) GROUP BY matrix_id
"""

ALIAS_CONFLICTS = f"""
    SELECT observed_name, count(DISTINCT entries.canonical_nom) AS n_meanings, latest.canonical_nom
    FROM zone_aliases entries JOIN ({CURRENT_ALIASES}) latest USING (observed_name)
    GROUP BY observed_name, latest.canonical_nom HAVING n_meanings > 1
"""

EDGES = f"""
    WITH named AS (
        SELECT matrix_id, row_no, coalesce(canonical_nom, zone) AS name, travel_minutes
        FROM ({_NUMBERED_ROWS}) LEFT JOIN ({CURRENT_ALIASES}) ON zone = observed_name
        WHERE zone IS NOT NULL AND matrix_id IN (SELECT matrix_id FROM ({MATRIX_VALIDATION}) WHERE is_sound)
    )
    SELECT a.name AS origin, b.name AS destination, min(a.travel_minutes[b.row_no]) AS minutes
    FROM named a JOIN named b USING (matrix_id) WHERE isfinite(a.travel_minutes[b.row_no]) GROUP BY 1, 2
"""

ACTIVE_ON_ALL_DATES = f"""
    SELECT zone, date, value AS cumulative_suspected_cases FROM ({REPORTS})
    WHERE metric = 'cumulative_suspected_cases' AND value > 0
"""

_ACTIVE_IN_WINDOW = f"{ACTIVE_ON_ALL_DATES} AND {IN_WINDOW}"


def build_nearest_active_query(
    active_query: str, edge_condition: str, edges_query: str = EDGES
) -> str:
    """Build a query for the minimum minutes to an active zone per zone and date, over edges matching ``edge_condition``."""
    return f"""
        WITH edges AS ({edges_query}), active AS ({active_query}),
        origins AS (SELECT origin AS zone FROM edges UNION SELECT destination FROM edges),
        days AS (SELECT list(DISTINCT date) FROM active WHERE zone IN (FROM origins)),
        reached AS (
            SELECT origin AS zone, date, min(minutes) AS min_minutes_to_active_zone
            FROM edges JOIN active ON destination = active.zone WHERE {edge_condition} GROUP BY 1, 2
        )
        SELECT * FROM (SELECT zone, unnest((FROM days)) AS date FROM origins)
        LEFT JOIN reached USING (zone, date)"""


NEAREST_ACTIVE = build_nearest_active_query(_ACTIVE_IN_WINDOW, "true")

NEAREST_OTHER_ACTIVE = build_nearest_active_query(
    _ACTIVE_IN_WINDOW, "origin <> destination"
)

_ROUTES = f"""
    FROM (SELECT {unwrap_cell("origin")}, {unwrap_cell("destination")}, travel_minutes FROM route_times)
    AS routes(origin, destination, minutes) WHERE origin <> '' AND destination <> '' AND isfinite(minutes)
"""

NEAREST_ACTIVE_BY_ROUTE = build_nearest_active_query(
    _ACTIVE_IN_WINDOW, "origin <> destination", _ROUTES
)

UNMATCHED_ACTIVE = f"SELECT * FROM ({_ACTIVE_IN_WINDOW}) WHERE zone NOT IN (SELECT origin FROM ({EDGES}))"

ACTIVE_ZONE_LISTS = f"""
    SELECT date, count(*) AS n_active, string_agg(zone, '|' ORDER BY zone) AS active_zones
    FROM ({_ACTIVE_IN_WINDOW}) GROUP BY date
"""

MINUTES_TO_EPICENTRE = f"""
    SELECT {unwrap_cell("origin")} AS zone, min({finite_or_null("travel_minutes")}) AS travel_time_to_epicenter
    FROM route_times WHERE {unwrap_cell("destination")} = 'Zandoru' AND {unwrap_cell("origin")} <> '' GROUP BY 1
"""
