"""DuckDB reference queries for the jobs in `dedup`."""

from chatpulse.plans import common_sql as sql

DEDUP_TIME_ORDER = f"""
WITH {sql.MESSAGES}
SELECT * FROM messages
QUALIFY sender IS NULL OR coalesce(
    timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY sender ORDER BY timestamp_ms, seq) > 30000,
    true
)
"""

DEDUP_ARRIVAL_ORDER = f"""
WITH {sql.MESSAGES}
SELECT seq, sender, timestamp_ms, is_remembered IS NOT NULL AS is_repeat
FROM {sql.with_match("messages")}
"""

DEDUP_WITH_EXPIRY = f"""
WITH {sql.MESSAGES}
SELECT seq, sender, timestamp_ms,
    CASE is_remembered WHEN true THEN 'repeat' WHEN false THEN 'expired' ELSE 'first' END AS verdict
FROM {sql.with_match("messages")}
"""

DEDUP_CUSTOM_KEY = f"""
WITH {sql.MESSAGES}
SELECT seq, sender, timestamp_ms FROM messages AS judged
WHERE NOT EXISTS (
    SELECT 1 FROM messages AS seen
    WHERE seen.sender = judged.sender AND seen.content = judged.content AND seen.seq < judged.seq
        AND seen.timestamp_ms BETWEEN judged.timestamp_ms - 2500 AND judged.timestamp_ms + 2501
)
"""

DEDUP_HORIZON_SWEEP = f"""
WITH {sql.MESSAGES}
SELECT horizon_ms, timestamp_ms // 86400000 * 86400000 AS day_start_ms,
    count(*) FILTER (pause_ms IS NULL OR pause_ms > horizon_ms // 2) AS kept,
    count(*) FILTER (pause_ms <= horizon_ms // 2) AS dropped
FROM (
    SELECT *, unnest([2000, 10000, 60000, 300000, 3600000]::BIGINT[]) AS horizon_ms
    FROM {sql.with_pause("messages")}
)
GROUP BY ALL
"""

SENDER_BURSTS = f"""
WITH {sql.MESSAGES},
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 30000) OVER (PARTITION BY sender ORDER BY timestamp_ms)
        AS burst
    FROM {sql.with_pause("messages")} WHERE sender IS NOT NULL
),
bursts AS (
    SELECT sender, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS messages,
        len(list_distinct(flatten(list(topics)))) AS group_count
    FROM numbered GROUP BY sender, burst
)
SELECT *, start_ms - lag(end_ms) OVER (PARTITION BY sender ORDER BY start_ms) AS pause_ms
FROM bursts
"""
