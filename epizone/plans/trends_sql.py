"""DuckDB SQL reference queries for the trend jobs."""

from epizone.plans.inputs_sql import IN_WINDOW, REPORTS

DAILY_NEW_CASES = f"""
    WITH known AS (
        SELECT * FROM ({REPORTS})
        WHERE metric IN ('cumulative_suspected_cases', 'cumulative_confirmed_cases') AND value IS NOT NULL
    ), calendar AS (
        SELECT zone, metric, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM known GROUP BY zone, metric
    ), daily AS (
        SELECT c.zone, c.metric, c.date, k.value AS cumulative, k.date = c.date AS is_reported,
               greatest(k.value - lag(k.value) OVER (PARTITION BY c.zone, c.metric ORDER BY c.date), 0)
               AS new_cases
        FROM calendar c ASOF JOIN known k ON c.zone = k.zone AND c.metric = k.metric AND c.date >= k.date
    )
    SELECT *, sum(new_cases) OVER (PARTITION BY zone, metric ORDER BY date ROWS 3 PRECEDING) AS trailing_4_days
    FROM daily
"""

GROWTH_RATIOS = f"""
    SELECT zone, date,
           trailing_4_days / nullif(lag(trailing_4_days, 4) OVER (PARTITION BY zone ORDER BY date), 0)
           AS rt_proxy
    FROM ({DAILY_NEW_CASES}) WHERE metric = 'cumulative_suspected_cases'
    QUALIFY count(*) FILTER (is_reported) OVER (PARTITION BY zone) >= 8
"""


def _rank_zones_by_latest_value(query: str, measure: str) -> str:
    return f"""
        WITH latest AS (
            SELECT * FROM ({query}) WHERE {measure} IS NOT NULL QUALIFY date = max(date) OVER (PARTITION BY zone)
        )
        SELECT zone, row_number() OVER (ORDER BY {measure} DESC, zone)::INT AS rank_no, date, {measure}
        FROM latest QUALIFY rank_no <= 15"""


FASTEST_GROWING_ZONES = _rank_zones_by_latest_value(GROWTH_RATIOS, "rt_proxy")

MOST_AFFECTED_ZONES = _rank_zones_by_latest_value(
    f"SELECT *, value AS cumulative_confirmed_cases FROM ({REPORTS}) WHERE metric = 'cumulative_confirmed_cases'",
    "cumulative_confirmed_cases",
)

EPIDEMIC_CURVE = f"""
    SELECT date, sum(value) FILTER (metric = 'new_confirmed_cases') AS new_confirmed_cases,
           sum(value) FILTER (metric = 'new_suspected_cases') AS new_suspected_cases
    FROM ({REPORTS}) GROUP BY date
"""

FATALITY_TREND = f"""
    SELECT date, sum(value) FILTER (metric = 'cumulative_confirmed_cases') AS cases,
           sum(value) FILTER (metric = 'cumulative_confirmed_deaths') AS deaths,
           100 * deaths / nullif(cases, 0) AS cfr_percent, date = max(date) OVER () AS is_latest
    FROM ({REPORTS}) GROUP BY date
"""

DAILY_MEANS = f"""
    SELECT metric, date, count(*) AS n_zones, avg(value) AS mean_value,
           mean_value - 1.96 * stddev_samp(value) / sqrt(n_zones) AS band_low,
           mean_value + 1.96 * stddev_samp(value) / sqrt(n_zones) AS band_high
    FROM ({REPORTS})
    WHERE metric IN ('cumulative_confirmed_cases', 'new_confirmed_cases') AND value IS NOT NULL AND {IN_WINDOW}
    GROUP BY metric, date
"""
