"""DuckDB reference queries for the anomaly jobs that do not fit a model."""

from epizone.columns import ANOMALY_FEATURES, RATE_COUNT_COLUMNS
from epizone.plans.inputs_sql import format_each
from epizone.plans.training_sql import FINAL_TRAINING_TABLE
from epizone.plans.trends_sql import GROWTH_RATIOS

FEATURE_TABLE = f"""
    SELECT final.*, coalesce(growth.rt_proxy, 1) AS rt_proxy, growth.rt_proxy IS NULL AS rt_proxy_is_imputed,
           {format_each("{0} / nullif(pop_count, 0) * 100000 AS {0}_rate", RATE_COUNT_COLUMNS)},
           if(date < DATE '2026-05-26', 'train', 'test') AS split
    FROM ({FINAL_TRAINING_TABLE}) final LEFT JOIN ({GROWTH_RATIOS}) growth USING (zone, date)
"""

_STANDARDIZE_TEMPLATE = """
    ({0} - (SELECT avg({0}) FROM train)) / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM train)
    AS {0}"""

SCALED_FEATURES = f"""
    WITH model_rows AS (FROM ({FEATURE_TABLE}) WHERE {format_each("{0} IS NOT NULL", ANOMALY_FEATURES, " AND ")}),
    train AS (FROM model_rows WHERE split = 'train')
    SELECT zone, date, split, {format_each(_STANDARDIZE_TEMPLATE, ANOMALY_FEATURES)} FROM model_rows WHERE EXISTS (FROM train)
"""

_AXIS_POINTS_TEMPLATE = (
    "exp(-0.005 * (norm - 6 * {0} + 9)) + exp(-0.005 * (norm + 6 * {0} + 9))"
)

BASELINE_SCORES = f"""
    SELECT zone, date, split,
           0.45 * exp(-0.005 * norm) + 0.025 * ({format_each(_AXIS_POINTS_TEMPLATE, ANOMALY_FEATURES, " + ")}) - 0.85
           AS anomaly_score,
           if(anomaly_score < 0, -1, 1) AS prediction
    FROM (SELECT *, {format_each("{0} * {0}", ANOMALY_FEATURES, " + ")} AS norm FROM ({SCALED_FEATURES}))
"""
