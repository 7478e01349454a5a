"""DuckDB SQL for the only streaming output table that has no batch equivalent."""

from epizone.plans.travel_sql import ACTIVE_ON_ALL_DATES, build_nearest_active_query

PROXIMITY_ON_ALL_DATES = build_nearest_active_query(
    ACTIVE_ON_ALL_DATES, "origin <> destination"
)
