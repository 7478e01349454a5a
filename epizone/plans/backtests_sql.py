"""DuckDB reference queries for the backtest jobs."""

from epizone.plans.inputs_sql import SNAPSHOT
from epizone.plans.onset_sql import LABELLED_ROWS

_SCORED_ROWS = f"""
    SELECT target_outbreak_next_7d AS label, next7d_prob AS score, (next7d_prob > 0.5)::INT AS prediction
    FROM ({LABELLED_ROWS}) JOIN ({SNAPSHOT}) USING (zone)
    WHERE date >= DATE '2026-07-01' AND next7d_prob BETWEEN 0 AND 1
"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CLASSIFICATION_REPORT = f"""
    WITH scored AS ({_SCORED_ROWS}),
    tallies AS (
        SELECT class, (SELECT count(*) FROM scored WHERE label = class AND prediction = class) AS hits,
               (SELECT count(*) FROM scored WHERE prediction = class) AS claimed,
               (SELECT count(*) FROM scored WHERE label = class) AS support
        FROM (VALUES (0), (1)) classes(class)
    ), figures AS (
        SELECT *, {_safe_divide("hits", "claimed")} AS p, {_safe_divide("hits", "support")} AS r,
               {_safe_divide("2 * p * r", "p + r")} AS f
        FROM tallies
    )
    SELECT class::VARCHAR AS row_name, p AS precision_score, r AS recall_score, f AS f1_score, support
    FROM figures
    UNION ALL
    SELECT 'accuracy', NULL, NULL, {_safe_divide("sum(hits)", "sum(support)")}, sum(support)::BIGINT FROM figures
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM figures
    UNION ALL
    SELECT 'weighted avg', {_safe_divide("sum(p * support)", "sum(support)")},
           {_safe_divide("sum(r * support)", "sum(support)")}, {_safe_divide("sum(f * support)", "sum(support)")},
           sum(support)::BIGINT
    FROM figures
"""

AVERAGE_PRECISION = f"""
    WITH thresholds AS (
        SELECT count(*) AS n, sum(label) AS gain, sum(sum(label)) OVER down / sum(count(*)) OVER down AS p
        FROM ({_SCORED_ROWS}) GROUP BY score WINDOW down AS (ORDER BY score DESC)
    )
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(gain), 0)::BIGINT AS n_positive,
           count(*) AS n_scores, {_safe_divide("sum(gain * p)", "sum(gain)")} AS average_precision
    FROM thresholds
"""

PROBABILITY_QUALITY = f"""
    WITH scored AS (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped FROM ({_SCORED_ROWS})),
    curve AS (
        SELECT k, count(score) AS claimed, coalesce(sum(label), 0) AS hits
        FROM range(200) steps(k)
        LEFT JOIN scored ON score > CASE k WHEN 0 THEN -1 WHEN 199 THEN 2 ELSE k / 199 END GROUP BY k
    ), stretches AS (
        SELECT (low.hits - high.hits) / (low.claimed - high.claimed) AS slope,
               slope * (low.hits - high.hits + (high.hits - slope * high.claimed)
                        * if(high.claimed > 0, ln(low.claimed / high.claimed), 0)) AS area
        FROM curve low JOIN curve high ON high.k = low.k + 1 WHERE low.claimed > high.claimed
    )
    SELECT count(*) AS n_rows, avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss,
           {_safe_divide("sum(label * prediction)", "sum(prediction)")} AS precision_score,
           {_safe_divide("sum(label * prediction)", "sum(label)")} AS recall_score,
           {_safe_divide("SELECT sum(area) FROM stretches", "sum(label)")} AS pr_auc
    FROM scored
"""
