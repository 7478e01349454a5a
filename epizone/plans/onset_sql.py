"""DuckDB reference queries for the onset jobs that do not fit a model."""

from epizone.plans.context_sql import POPULATION
from epizone.plans.inputs_sql import REPORTS
from epizone.plans.travel_sql import MINUTES_TO_EPICENTRE

CASE_HISTORY = f"""
    WITH counts AS (
        SELECT zone, date, coalesce(try_cast(trunc(value) AS BIGINT), 0) AS cumulative_confirmed_cases
        FROM ({REPORTS}) WHERE metric = 'cumulative_confirmed_cases'
    ), first_cases AS (
        SELECT zone, min(date) AS first_case_date FROM counts WHERE cumulative_confirmed_cases > 0 GROUP BY zone
    )
    SELECT *, greatest(date - first_case_date, 0)::INT AS days_since_first_case
    FROM counts LEFT JOIN first_cases USING (zone)
"""

ONSET_FEATURE_ROWS = f"""
    SELECT zone, date, cumulative_confirmed_cases, days_since_first_case, coalesce(pop_density, 0) AS pop_density,
           coalesce(travel_time_to_epicenter, -1) AS travel_time_to_epicenter
    FROM ({CASE_HISTORY}) LEFT JOIN ({POPULATION}) USING (zone) LEFT JOIN ({MINUTES_TO_EPICENTRE}) USING (zone)
"""

_CASE_INCREASE = "greatest(cumulative_confirmed_cases::HUGEINT - lag(cumulative_confirmed_cases) OVER by_date, 0)"

LABELLED_ROWS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER by_date - 1 AS i, {_CASE_INCREASE} AS rise
        FROM ({ONSET_FEATURE_ROWS}) WINDOW by_date AS (PARTITION BY zone ORDER BY date)
    )
    SELECT here.* EXCLUDE (i, rise), bool_or(ahead.rise > 0)::INT AS target_outbreak_next_7d
    FROM numbered here JOIN numbered ahead
      ON here.zone = ahead.zone AND ahead.i BETWEEN greatest(7, here.i + 1) AND here.i + 7
    GROUP BY ALL
"""

CALENDAR_LABELS = f"""
    WITH rises AS (
        SELECT zone, date, {_CASE_INCREASE} AS rise, max(date) OVER (PARTITION BY zone) AS last_date
        FROM ({CASE_HISTORY}) WINDOW by_date AS (PARTITION BY zone ORDER BY date)
    )
    SELECT here.zone, here.date, try_cast(coalesce(sum(ahead.rise), 0) AS BIGINT) AS cases_next_7_days,
           (coalesce(sum(ahead.rise), 0) > 0)::INT AS label
    FROM rises here LEFT JOIN rises ahead ON here.zone = ahead.zone AND ahead.date - here.date BETWEEN 1 AND 7
    WHERE here.last_date - here.date >= 7 GROUP BY here.zone, here.date
"""

CLASS_WEIGHTS = f"""
    SELECT target_outbreak_next_7d AS label, count(*) AS n_rows, sum(count(*)) OVER () / (2 * n_rows) AS weight
    FROM ({LABELLED_ROWS}) WHERE date < DATE '2026-07-01' GROUP BY 1
"""
