"""DuckDB SQL reference queries for the first run of the update jobs."""

from epizone.plans.inputs_sql import KEYED_LINES, standing

_HISTORY_LINES = f"{KEYED_LINES} AND received_at < TIMESTAMPTZ '2026-07-15 00:00:00+00'"
_INCOMING_LINES = (
    f"{KEYED_LINES} AND received_at >= TIMESTAMPTZ '2026-07-15 00:00:00+00'"
)

APPENDED_HISTORY = f"""
    WITH history AS ({_HISTORY_LINES})
    SELECT lower(zone) AS zone, date, metric, value, false AS is_new FROM history
    UNION
    SELECT lower(zone), date, metric, value, true FROM ({_INCOMING_LINES})
    WHERE coalesce(date > (SELECT max(date) FROM history), true)
"""

REPORT_CHANGES = f"""
    SELECT zone, date, metric, if(incoming.received_at IS NULL, kept.value, incoming.value) AS value,
           kept.value AS old_value,
           CASE WHEN kept.received_at IS NULL THEN 'insert' WHEN incoming.received_at IS NULL THEN 'kept'
                WHEN kept.value IS NOT DISTINCT FROM incoming.value THEN 'same' ELSE 'update' END AS change_kind
    FROM ({standing(_HISTORY_LINES)}) kept FULL JOIN ({standing(_INCOMING_LINES)}) incoming USING (zone, date, metric)
"""
