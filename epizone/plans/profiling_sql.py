"""DuckDB reference queries for the profiling jobs that produce exact results."""

from epizone.columns import METRICS, MOBILITY_COLUMNS
from epizone.plans.anomalies_sql import FEATURE_TABLE
from epizone.plans.inputs_sql import IN_WINDOW, MERGED_REPORTS, REPORTS, format_each
from epizone.plans.training_sql import (
    POLICY_STEPS,
    TRAINING_CELLS,
    TRAINING_COLUMNS,
    TRAINING_TABLE,
)

_STAGE_CONDITIONS = {
    "merged": "true",
    "zone_level": "zone IS NOT NULL AND date IS NOT NULL",
    "training_window": f"zone IS NOT NULL AND {IN_WINDOW}",
}

STAGE_SUMMARY = f"WITH merged AS ({MERGED_REPORTS})" + " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT zone) AS n_zones,
           count(DISTINCT zone) FILTER (coalesce({", ".join(METRICS)}) IS NOT NULL) AS n_zones_with_values,
           min(date) AS first_date, max(date) AS last_date,
           count(new_suspected_cases) / nullif(count(*), 0) AS target_share
    FROM merged WHERE {condition}""" for stage, condition in _STAGE_CONDITIONS.items())

METRIC_STATISTICS = f"""
    SELECT metric, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75, max(value) AS max_value
    FROM (SELECT unnest([{format_each("'{0}'", METRICS)}]) AS metric)
    LEFT JOIN (FROM ({REPORTS}) WHERE {IN_WINDOW}) USING (metric) GROUP BY metric
"""

MISSINGNESS = f"""
    WITH cells AS ({TRAINING_CELLS}),
    nulls AS (SELECT name, count(*) AS n_rows, count(*) - count(value) AS n_null FROM cells GROUP BY name),
    with_keys AS (FROM nulls UNION SELECT unnest(['zone', 'date']), n_rows, 0 FROM nulls)
    SELECT name AS column_name, row_number() OVER (ORDER BY n_null DESC, name)::INT AS rank_no, n_null,
           ((2000 * n_null + n_rows) // (2 * n_rows)) / 10 AS null_percent,
           10 * n_null > 7 * n_rows AS too_sparse
    FROM with_keys
"""

_SOURCE_GAP_CONDITIONS = {
    "proximity": "min_minutes_to_active_zone IS NULL",
    "mobility": format_each("{0} IS NULL", MOBILITY_COLUMNS.values(), " AND "),
    "population": "pop_count IS NULL",
}

SOURCE_GAPS = f"WITH training AS ({TRAINING_TABLE})" + " UNION ALL ".join(f"""
    SELECT '{source}' AS source, count(*) AS n_rows, count(*) FILTER ({gap_condition}) AS n_uncovered,
           count(DISTINCT zone) FILTER ({gap_condition}) AS n_zones_uncovered
    FROM training""" for source, gap_condition in _SOURCE_GAP_CONDITIONS.items())

# Column counts are derived from the unpivoted rows, so this query requires a non-empty training table.
CLEANING_FUNNEL = f"WITH {POLICY_STEPS}" + " UNION ALL ".join(f"""
    SELECT {step} AS step_no, count(DISTINCT (zone, date)) AS n_rows, count(DISTINCT zone) AS n_zones,
           (count(DISTINCT name) + 2)::INT AS n_columns, count(*) - count(value) AS n_null_cells
    FROM step{step}""" for step in range(8))

_CORRELATION_COLUMNS = format_each(
    "'{0}'", (name for name in TRAINING_COLUMNS if not name.startswith("national_"))
)

CORRELATIONS = f"""
    WITH cells AS (FROM ({TRAINING_CELLS}) WHERE value IS NOT NULL),
    measured AS (
        SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
               CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                    THEN corr(a.value, b.value) END AS r
        FROM cells a JOIN cells b USING (zone, date) GROUP BY 1, 2
    )
    SELECT column_a, column_b, coalesce(n_rows, 0) AS n_rows, r
    FROM (SELECT column_a, unnest([{_CORRELATION_COLUMNS}]) AS column_b FROM (SELECT unnest([{_CORRELATION_COLUMNS}]) AS column_a))
    LEFT JOIN measured USING (column_a, column_b)
"""

COLLINEAR_PAIRS = f"""
    SELECT *, row_number() OVER (ORDER BY abs(r) DESC, column_a, column_b)::INT AS rank_no
    FROM (
        SELECT column_a, column_b, round(c.r, 3) AS r FROM ({CORRELATIONS}) c
        WHERE column_a < column_b AND abs(c.r) > 0.9
    )
"""

COLLINEAR_GROUPS = f"""
    WITH RECURSIVE correlations AS MATERIALIZED ({CORRELATIONS}),
    filled AS (SELECT column_a AS member, n_rows FROM correlations WHERE column_a = column_b),
    connected AS (
        SELECT member AS column_name, member FROM filled
        UNION
        SELECT column_name, column_b FROM connected JOIN correlations ON member = column_a WHERE abs(r) > 0.9
    )
    SELECT column_name, first(member ORDER BY n_rows DESC, member) AS kept_column, count(*)::INT AS group_size
    FROM connected JOIN filled USING (member) GROUP BY column_name
"""

CHARTED_VALUES = f"""
    SELECT feature, value FROM ({FEATURE_TABLE}) UNPIVOT (value FOR feature IN (
        cumulative_confirmed_cases, cumulative_suspected_cases, cumulative_suspected_deaths, new_confirmed_cases,
        new_suspected_cases, min_minutes_to_active_zone, pop_count, pop_density, rt_proxy))
"""

FEATURE_HISTOGRAMS = f"""
    WITH charted AS ({CHARTED_VALUES}),
    spans AS (
        SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
               max(value) + margin AS high
        FROM charted GROUP BY feature
    ), counts AS (
        SELECT feature, least(floor((value - low) * 15 / (high - low)) + 1, 15)::INT AS bin_no, count(*) AS n
        FROM charted JOIN spans USING (feature) GROUP BY 1, 2
    )
    SELECT feature, bin_no, low + (high - low) * (bin_no - 1) / 15 AS bin_low,
           low + (high - low) * bin_no / 15 AS bin_high, coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(generate_series(1, 15))::INT AS bin_no FROM spans)
    LEFT JOIN counts USING (feature, bin_no)
"""
