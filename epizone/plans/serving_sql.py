"""DuckDB reference queries for the jobs that read the serving snapshot."""

from epizone.plans.inputs_sql import SNAPSHOT

WATCHLIST = f"""
    SELECT zone, row_number() OVER (ORDER BY warning_score DESC, zone) AS rank_no, province, on_border,
           warning_score, cumulative_cases, new_cases_last7, updated
    FROM ({SNAPSHOT})
    WHERE warning_score BETWEEN 0 AND 1 AND province IS NOT NULL AND on_border IS NOT NULL
      AND cumulative_cases IS NOT NULL AND new_cases_last7 IS NOT NULL AND updated IS NOT NULL
"""

ANSWERED_REQUESTS = f"""
    SELECT request_id, zone IS NOT NULL AS found, zone, province, on_border,
           next7d_prob AS next7d_case_probability, cumulative_cases, days_since_first_case, travel_time_min,
           population_density
    FROM lookup_requests LEFT JOIN ({SNAPSHOT}) ON lower(zone_name) = lower(zone)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY zone) = 1
"""

BORDER_PROVINCES_ON_WARNING = f"""
    SELECT province, count(*) AS n_zones, sum(new_cases_last7)::BIGINT AS new_cases_last7,
           first(zone ORDER BY warning_score DESC, zone) AS top_zone, max(warning_score) AS top_score
    FROM ({SNAPSHOT}) WHERE on_border AND warning_score BETWEEN 0.6 AND 1 GROUP BY province
"""

RISK_BANDS = f"""
    SELECT zone,
           CASE WHEN warning_score >= 0.8 THEN 4 WHEN warning_score >= 0.6 THEN 3
                WHEN warning_score >= 0.4 THEN 2 WHEN warning_score >= 0.2 THEN 1 ELSE 0 END AS band,
           round(p::VARCHAR::DECIMAL(30, 24) * 100, 1)::VARCHAR || '%' AS probability_display,
           CASE WHEN p >= 0.5 THEN 'HIGH RISK' WHEN p < 0.5 THEN 'LOW RISK' END AS risk
    FROM (SELECT *, CASE WHEN next7d_prob BETWEEN 0 AND 1 THEN next7d_prob END AS p FROM ({SNAPSHOT}))
"""

_REQUIRED_COLUMNS = (
    "province on_border warning_score next7d_prob cumulative_cases new_cases_last7 days_since_first_case "
    "travel_time_min population_density updated"
)
_VALIDATION_RULES = [
    *((name, "required", f"{name} IS NULL") for name in _REQUIRED_COLUMNS.split()),
    *(
        (name, "in_range", f"{name} NOT BETWEEN 0 AND 1")
        for name in ("warning_score", "next7d_prob")
    ),
]

SNAPSHOT_VIOLATIONS = f"WITH served AS ({SNAPSHOT})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{rule}' AS rule_name, count(*) AS n_failed, min(zone) AS first_zone
    FROM served WHERE {failure_condition}"""
    for name, rule, failure_condition in _VALIDATION_RULES
)
